SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id,
       rating::DECIMAL(28, 9) AS rating, created_at, updated_at
FROM drivers_raw
WHERE driver_id >= 0
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY created_at NULLS FIRST, load_seq) = 1
