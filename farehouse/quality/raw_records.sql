-- Every raw row in one shape, its source columns as a map of text.
SELECT 'cities_raw' AS table_name, city_id AS record_id, launch_date::TIMESTAMP AS first_by, load_seq,
       to_json(r)::MAP(VARCHAR, VARCHAR) AS fields
FROM cities_raw r
UNION ALL SELECT 'drivers_raw', driver_id, created_at, load_seq, to_json(r)::MAP(VARCHAR, VARCHAR)
FROM drivers_raw r
UNION ALL SELECT 'riders_raw', rider_id, created_at, load_seq, to_json(r)::MAP(VARCHAR, VARCHAR)
FROM riders_raw r
UNION ALL SELECT 'trips_raw', trip_id, created_at, load_seq, to_json(r)::MAP(VARCHAR, VARCHAR)
FROM trips_raw r
UNION ALL SELECT 'payments_raw', payment_id, created_at, load_seq, to_json(r)::MAP(VARCHAR, VARCHAR)
FROM payments_raw r
UNION ALL SELECT 'driver_status_events_raw', event_id, event_timestamp, load_seq,
                 to_json(r)::MAP(VARCHAR, VARCHAR)
FROM driver_status_events_raw r
