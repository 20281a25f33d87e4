WITH first_arrivals AS (
    SELECT * FROM trips_raw
    WHERE trip_id >= 0 AND synced_at <= requested_at + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY synced_at, load_seq) = 1
)
SELECT city_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 'completed') AS completed_trips,
       coalesce(sum(actual_fare) FILTER (status = 'completed'), 0)::DECIMAL(38, 9) AS gross_revenue,
       max(surge_multiplier)::DECIMAL(28, 9) AS max_surge
FROM first_arrivals
GROUP BY ALL
