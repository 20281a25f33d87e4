-- The trips that name both a rider and a driver.
SELECT *, trip_id IN (SELECT trip_id FROM fraud_detection_insights) AS flagged
FROM stg_trips
WHERE rider_id IS NOT NULL AND driver_id IS NOT NULL
