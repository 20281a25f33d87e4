SELECT * EXCLUDE (load_seq, synced_at)
         REPLACE (estimated_fare::DECIMAL(28, 9) AS estimated_fare,
                  actual_fare::DECIMAL(28, 9) AS actual_fare,
                  surge_multiplier::DECIMAL(28, 9) AS surge_multiplier),
       count(DISTINCT load_seq) OVER (PARTITION BY trip_id) AS deliveries
FROM trips_raw
WHERE trip_id >= 0
QUALIFY row_number() OVER (PARTITION BY trip_id
                           ORDER BY updated_at DESC NULLS LAST, load_seq DESC) = 1
