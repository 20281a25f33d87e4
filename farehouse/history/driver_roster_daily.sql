SELECT day::DATE AS roster_date, city_id, driver_status, count(*) AS drivers,
       avg(rating) AS avg_rating
FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-05-19', INTERVAL 1 DAY) days (day)
JOIN drivers_history_rebuild ON valid_from <= day AND day < valid_to
GROUP BY ALL
