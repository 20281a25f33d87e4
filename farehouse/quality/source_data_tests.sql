SELECT * EXCLUDE (layer) FROM column_check_results WHERE layer = 'raw'
