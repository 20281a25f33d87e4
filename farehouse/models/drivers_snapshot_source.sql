SELECT * EXCLUDE (load_seq, synced_at)
         REPLACE (rating::DECIMAL(28, 9) AS rating,
                  strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
                  strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at)
FROM drivers_raw
WHERE driver_id >= 0
