SELECT t.city_id,
       CASE WHEN t.surge_multiplier > 10 THEN 'extreme' WHEN t.surge_multiplier > 2 THEN 'high'
            WHEN t.surge_multiplier > 1 THEN 'low' WHEN t.surge_multiplier <= 1 THEN 'none'
            ELSE 'unknown' END AS surge_band,
       count(*) AS trips,
       count(c.trip_id) AS completed_trips,
       count(*) FILTER (t.status IN ('cancelled', 'no_show')) AS lost_trips,
       count(c.trip_id) / count(*) AS completion_rate,
       avg(c.actual_fare) AS avg_fare,
       coalesce(sum(c.net), 0) AS net_revenue
FROM stg_trips t
LEFT JOIN completed_trips c ON c.trip_id = t.trip_id
GROUP BY ALL
