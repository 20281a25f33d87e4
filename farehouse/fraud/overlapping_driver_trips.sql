WITH rides AS (
    SELECT * FROM stg_trips WHERE status = 'completed' AND dropoff_at > pickup_at
)
SELECT t.trip_id, t.driver_id, t.pickup_at, o.trip_id AS other_trip_id, o.dropoff_at AS busy_until,
       date_sub('second', t.pickup_at, least(o.dropoff_at, t.dropoff_at)) AS overlap_seconds
FROM rides t
JOIN rides o ON o.driver_id = t.driver_id AND t.pickup_at < o.dropoff_at
            AND (o.pickup_at, o.trip_id) < (t.pickup_at, t.trip_id)
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY o.dropoff_at DESC, o.trip_id) = 1
