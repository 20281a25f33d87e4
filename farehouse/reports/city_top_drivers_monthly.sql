WITH earnings AS (
    SELECT city_id, date_trunc('month', requested_at)::DATE AS trip_month, driver_id,
           count(*) AS trips, sum(net) AS net_revenue
    FROM completed_trips
    WHERE city_id IS NOT NULL AND requested_at IS NOT NULL
      AND driver_id IN (SELECT driver_id FROM stg_drivers)
    GROUP BY ALL
)
SELECT city_id, trip_month,
       (row_number() OVER (board ORDER BY net_revenue DESC, driver_id))::INT AS place,
       driver_id, trips, net_revenue,
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER board, 0) AS revenue_share
FROM earnings
WINDOW board AS (PARTITION BY city_id, trip_month)
QUALIFY place <= 10
