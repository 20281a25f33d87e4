WITH delays AS (
    SELECT 'trips_raw' AS table_name, created_at AS happened_at, synced_at FROM trips_raw
    UNION ALL
    SELECT 'payments_raw', created_at, synced_at FROM payments_raw
    UNION ALL
    SELECT 'driver_status_events_raw', event_timestamp, synced_at FROM driver_status_events_raw
), counted AS (
    SELECT table_name,
           (SELECT min(hours) FROM unnest([1, 2, 6, 24, 48, 72, 168, 720]) bounds (hours)
            WHERE synced_at <= happened_at + to_hours(hours)) AS within_hours,
           count(*) AS row_count
    FROM delays WHERE happened_at IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY within_hours NULLS LAST)
          / sum(row_count) OVER (PARTITION BY table_name) AS share_arrived
FROM counted
