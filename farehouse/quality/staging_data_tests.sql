SELECT * EXCLUDE (layer) FROM column_check_results WHERE layer = 'staging'
UNION ALL
SELECT 'stg_trips', 'trip_id', 'has_payment', count(*), count(*) = 0
FROM assert_completed_trip_has_payment
UNION ALL
SELECT 'stg_trips', 'trip_id', 'positive_duration', count(*), count(*) = 0
FROM assert_completed_trip_duration_positive
