SELECT driver_id, status, event_id, event_timestamp,
       max(event_timestamp) FILTER (status = 'online') OVER (PARTITION BY driver_id) AS last_online_at
FROM driver_status_events_raw
WHERE event_id >= 0 AND driver_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND status IN ('online', 'offline')
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, load_seq DESC) = 1
