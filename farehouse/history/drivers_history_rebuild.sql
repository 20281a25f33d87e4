WITH versions AS (
    SELECT driver_id, city_id, onboarding_date, driver_status, vehicle_id,
           rating::DECIMAL(28, 9) AS rating, date_trunc('second', updated_at) AS valid_from
    FROM drivers_raw
    WHERE driver_id >= 0 AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id, valid_from ORDER BY load_seq) = 1
)
SELECT *,
       lead(valid_from, 1, TIMESTAMP '9999-12-31') OVER in_time AS valid_to,
       row_number() OVER in_time AS version_no,
       lead(valid_from) OVER in_time IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY driver_id ORDER BY valid_from)
