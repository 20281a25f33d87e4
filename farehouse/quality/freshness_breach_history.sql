WITH checks AS (
    SELECT checked_at,
           (SELECT max(updated_at) FROM trips_raw WHERE synced_at <= checked_at) AS latest_updated_at
    FROM generate_series(TIMESTAMP '2026-04-30 01:00:00', TIMESTAMP '2026-05-20 01:00:00',
                         INTERVAL 1 HOUR) hours (checked_at)
)
SELECT *,
       date_sub('second', latest_updated_at, checked_at) AS age_seconds,
       CASE WHEN age_seconds <= 3600 THEN 'pass' WHEN age_seconds <= 7200 THEN 'warn'
            ELSE 'error' END AS state
FROM checks
