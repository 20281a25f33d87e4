WITH RECURSIVE drivers AS (
    SELECT * FROM drivers_raw WHERE driver_id >= 0
    QUALIFY row_number() OVER (PARTITION BY driver_id
                               ORDER BY updated_at DESC NULLS LAST, load_seq DESC) = 1
), driven AS (
    SELECT DISTINCT driver_id, vehicle_id FROM stg_trips
    WHERE vehicle_id <> '' AND driver_id IN (SELECT driver_id FROM drivers)
), reached (driver_id, hops, suspended_driver_id) USING KEY (driver_id) AS (
    SELECT driver_id, 0, driver_id FROM drivers WHERE driver_status = 'suspended'
    UNION ALL
    SELECT onward.driver_id, min(hops) + 1, min(suspended_driver_id)
    FROM reached
    JOIN driven via ON via.driver_id = reached.driver_id
    JOIN driven onward ON onward.vehicle_id = via.vehicle_id
    WHERE onward.driver_id NOT IN (SELECT driver_id FROM recurring.reached)
    GROUP BY onward.driver_id
)
SELECT * FROM reached
