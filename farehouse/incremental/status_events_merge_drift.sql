SELECT f.event_id, if(m.event_id IS NULL, 'missing', 'changed') AS finding,
       f.status AS full_status, f.event_timestamp AS full_timestamp,
       m.status AS merged_status, m.event_timestamp AS merged_timestamp
FROM (SELECT * FROM stg_driver_status_events EXCEPT SELECT * FROM status_events_incremental_merge) f
LEFT JOIN status_events_incremental_merge m ON m.event_id = f.event_id
