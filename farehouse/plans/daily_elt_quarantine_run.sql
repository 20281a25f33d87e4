WITH bad AS (
    SELECT DISTINCT table_name, record_id
    FROM cells
    WHERE layer = 'staging' AND (unaccepted OR (required AND value IS NULL))
), sound AS (
    SELECT table_name, record_id FROM cells WHERE layer = 'staging' EXCEPT SELECT * FROM bad
), sound_payments AS (
    SELECT * FROM stg_payments
    WHERE payment_id IN (SELECT record_id FROM sound WHERE table_name = 'stg_payments')
), paid AS (
    SELECT trip_id, sum(amount - fee) AS net
    FROM sound_payments WHERE payment_status = 'success' GROUP BY trip_id
), trips AS (
    SELECT trip_id,
           CASE WHEN driver_id NOT IN (SELECT record_id FROM sound WHERE table_name = 'stg_drivers')
                  OR rider_id NOT IN (SELECT record_id FROM sound WHERE table_name = 'stg_riders')
                  OR city_id NOT IN (SELECT record_id FROM sound WHERE table_name = 'stg_cities')
                THEN 'orphan'
                WHEN net < 0 OR (status = 'completed'
                                 AND (net IS NULL OR dropoff_at < pickup_at + INTERVAL 60 SECOND))
                THEN 'business_rule' END AS reason
    FROM stg_trips
    LEFT JOIN paid USING (trip_id)
    WHERE trip_id IN (SELECT record_id FROM sound WHERE table_name = 'stg_trips')
)
SELECT *, 'bad_value' AS reason FROM bad
UNION ALL
SELECT 'stg_driver_status_events', event_id, 'orphan'
FROM stg_driver_status_events
WHERE event_id IN (SELECT record_id FROM sound WHERE table_name = 'stg_driver_status_events')
  AND driver_id NOT IN (SELECT record_id FROM sound WHERE table_name = 'stg_drivers')
UNION ALL
SELECT 'stg_trips', trip_id, reason FROM trips WHERE reason IS NOT NULL
UNION ALL
SELECT 'stg_payments', payment_id, 'orphan'
FROM sound_payments
WHERE trip_id NOT IN (SELECT trip_id FROM trips WHERE reason IS NULL)
