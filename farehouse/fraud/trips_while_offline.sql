WITH events AS (
    SELECT * FROM stg_driver_status_events
    WHERE status IN ('online', 'offline') AND event_timestamp IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY driver_id, event_timestamp)
), pickups AS (
    SELECT trip_id, driver_id, pickup_at FROM stg_trips
    WHERE status = 'completed' AND driver_id IS NOT NULL AND pickup_at IS NOT NULL
)
SELECT t.*, coalesce(status, 'no_event') AS finding, event_id AS last_event_id,
       event_timestamp AS last_event_at
FROM pickups t
ASOF LEFT JOIN events e ON e.driver_id = t.driver_id AND pickup_at >= event_timestamp
WHERE status IS DISTINCT FROM 'online'
