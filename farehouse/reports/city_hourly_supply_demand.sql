WITH happenings AS (
    SELECT city_id, date_trunc('hour', requested_at) AS hour_start, trip_id, NULL AS driver_id
    FROM stg_trips WHERE requested_at IS NOT NULL
    UNION ALL
    SELECT city_id, unnest(range(date_trunc('hour', online_at), offline_at, INTERVAL 1 HOUR)),
           NULL, driver_id
    FROM driver_online_sessions
    JOIN stg_drivers USING (driver_id)
    WHERE online_at < offline_at AND offline_at <= online_at + INTERVAL 24 HOUR
)
SELECT city_id, hour_start, count(trip_id) AS requests, count(DISTINCT driver_id) AS online_drivers,
       requests / nullif(online_drivers, 0) AS requests_per_driver
FROM happenings
WHERE city_id IS NOT NULL
GROUP BY 1, 2
