SELECT trip_id,
       s.rider_id AS staged_rider_id, s.status AS staged_status, s.actual_fare AS staged_fare,
       l.rider_id AS latest_rider_id, l.status AS latest_status, l.actual_fare AS latest_fare,
       (coalesce(CASE WHEN l.status = 'completed' THEN l.actual_fare END, 0)
        - coalesce(CASE WHEN s.status = 'completed' THEN s.actual_fare END, 0))::DECIMAL(38, 9)
           AS gross_change
FROM stg_trips s
JOIN trips_latest_state_upsert l USING (trip_id)
WHERE s.rider_id IS DISTINCT FROM l.rider_id
   OR s.status IS DISTINCT FROM l.status
   OR s.actual_fare IS DISTINCT FROM l.actual_fare
