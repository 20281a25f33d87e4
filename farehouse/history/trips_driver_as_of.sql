SELECT trip_id, t.driver_id, requested_at, valid_from, driver_status, rating,
       v.vehicle_id AS assigned_vehicle_id, t.vehicle_id <> v.vehicle_id AS vehicle_mismatch
FROM stg_trips t
LEFT JOIN drivers_history_rebuild v
       ON v.driver_id = t.driver_id
      AND valid_from <= requested_at AND (requested_at < valid_to OR is_current)
