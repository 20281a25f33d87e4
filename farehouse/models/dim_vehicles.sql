SELECT v.vehicle_id,
       (SELECT count(*) FROM stg_drivers d WHERE d.vehicle_id = v.vehicle_id) AS assigned_drivers,
       count(trip_id) AS completed_trips,
       count(DISTINCT driver_id) AS drivers_seen,
       coalesce(sum(actual_fare), 0) AS gross_revenue,
       min(requested_at) AS first_trip_at,
       max(requested_at) AS last_trip_at
FROM (SELECT vehicle_id FROM stg_drivers UNION SELECT vehicle_id FROM stg_trips) v
LEFT JOIN completed_trips t ON t.vehicle_id = v.vehicle_id
WHERE v.vehicle_id <> ''
GROUP BY v.vehicle_id
