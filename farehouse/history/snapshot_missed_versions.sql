SELECT * EXCLUDE (is_current)
FROM drivers_history_rebuild
ANTI JOIN drivers_snapshot USING (driver_id, valid_from)
