SELECT * EXCLUDE (load_seq, synced_at)
         REPLACE (estimated_fare::DECIMAL(28, 9) AS estimated_fare,
                  actual_fare::DECIMAL(28, 9) AS actual_fare,
                  surge_multiplier::DECIMAL(28, 9) AS surge_multiplier)
FROM trips_raw
WHERE trip_id >= 0
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY created_at NULLS FIRST, load_seq) = 1
