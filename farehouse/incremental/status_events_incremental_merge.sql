SELECT * EXCLUDE (lookback, first_run_no) FROM merged_status_events WHERE lookback = 0
