SELECT * FROM (
    SELECT b.driver_id, b.valid_from AS changed_at,
           unnest(['driver_status', 'vehicle_id', 'rating']) AS attribute,
           unnest([a.driver_status, a.vehicle_id, a.rating::DECIMAL(4, 2)::VARCHAR]) AS old_value,
           unnest([b.driver_status, b.vehicle_id, b.rating::DECIMAL(4, 2)::VARCHAR]) AS new_value
    FROM drivers_history_rebuild a
    JOIN drivers_history_rebuild b ON b.driver_id = a.driver_id AND b.version_no = a.version_no + 1
)
WHERE old_value IS DISTINCT FROM new_value
