SELECT * FROM stg_driver_status_events
