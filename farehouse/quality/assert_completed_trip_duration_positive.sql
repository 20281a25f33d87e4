SELECT trip_id, trip_duration_minutes
FROM int_trips
WHERE status = 'completed' AND dropoff_at < pickup_at + INTERVAL 60 SECOND
