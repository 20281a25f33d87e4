WITH days AS (
    SELECT t.city_id, t.requested_at::DATE AS trip_date, city_name, count(*) AS trips,
           count(c.trip_id) AS completed_trips, coalesce(sum(c.actual_fare), 0) AS gross_revenue,
           coalesce(sum(c.net), 0) AS net_revenue
    FROM stg_trips t
    LEFT JOIN stg_cities USING (city_id)
    LEFT JOIN completed_trips c ON c.trip_id = t.trip_id
    WHERE t.requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(net_revenue) FROM days w
        WHERE w.city_id IS NOT DISTINCT FROM d.city_id
          AND w.trip_date BETWEEN d.trip_date - 6 AND d.trip_date) AS net_revenue_7d
FROM days d
