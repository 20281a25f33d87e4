SELECT event_id, driver_id, status, event_timestamp
FROM driver_status_events_raw
WHERE event_id >= 0
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp NULLS FIRST, load_seq) = 1
