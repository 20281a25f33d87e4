WITH lifetimes AS (
    SELECT driver_id, count(*) AS trips, count(actual_fare) AS fares, sum(actual_fare) AS gross,
           sum(net) AS net, min(requested_at) AS first_trip_at, max(requested_at) AS last_trip_at,
           -- The mean in whole billionths, because DuckDB divides decimals as doubles.
           sign(gross) * ((abs(gross * 1000000000)::HUGEINT * 2 + fares) // (2 * fares)) AS mean
    FROM completed_trips
    GROUP BY driver_id
)
SELECT driver_id, city_id, driver_status, rating, vehicle_id, onboarding_date, created_at,
       updated_at,
       coalesce(trips, 0) AS driver_lifetime_trips,
       (coalesce(mean, 0)::DECIMAL(28, 0) * 0.000000001)::DECIMAL(28, 9) AS avg_trip_value,
       coalesce(gross, 0) AS gross_revenue,
       coalesce(net, 0) AS net_revenue,
       first_trip_at, last_trip_at
FROM stg_drivers
LEFT JOIN lifetimes USING (driver_id)
