SELECT * EXCLUDE (version_no, is_current) FROM drivers_history_rebuild
