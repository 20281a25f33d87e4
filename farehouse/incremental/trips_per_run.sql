SELECT * FROM run_cuts JOIN trips_raw ON synced_at <= cut AND trip_id >= 0
QUALIFY row_number() OVER (PARTITION BY run_no, trip_id
                           ORDER BY created_at NULLS FIRST, load_seq) = 1
