SELECT * EXCLUDE (lookback) FROM merged_status_events WHERE lookback = 72
