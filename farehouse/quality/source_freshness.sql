SELECT TIMESTAMP '2026-05-20 01:00:00' AS checked_at,
       max(updated_at) AS latest_updated_at,
       date_sub('second', latest_updated_at, checked_at) AS age_seconds,
       CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 7200 THEN 'warn'
            ELSE 'error' END AS state
FROM trips_raw
