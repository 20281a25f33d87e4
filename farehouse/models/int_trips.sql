SELECT *,
       date_sub('minute', pickup_at, dropoff_at) AS trip_duration_minutes,
       if(is_corporate, 'Y', 'N') AS corporate_trip_flag,
       if(surge_multiplier > 10, 'Y', 'N') AS extreme_surge_flag
FROM stg_trips
