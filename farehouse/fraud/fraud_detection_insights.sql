SELECT trip_id, city_id, driver_id, rider_id,
       duplicate_payment_flag, failed_payment_on_completed_trip, extreme_surge_flag
FROM facts_trips
WHERE 'Y' IN (duplicate_payment_flag, failed_payment_on_completed_trip, extreme_surge_flag)
