WITH switches AS (
    SELECT * FROM stg_driver_status_events
    WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND status IN ('online', 'offline')
    QUALIFY status <> lag(status, 1, 'offline')
                          OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id)
)
SELECT event_id AS start_event_id, driver_id, event_timestamp AS online_at,
       lead(event_timestamp) OVER (PARTITION BY driver_id ORDER BY event_timestamp, event_id)
           AS offline_at,
       date_sub('second', online_at, offline_at) AS online_seconds
FROM switches
QUALIFY status = 'online'
