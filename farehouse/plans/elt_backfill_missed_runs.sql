WITH days (run_at) AS (
    SELECT * FROM generate_series(TIMESTAMP '2026-04-30 01:00:00', TIMESTAMP '2026-05-19 01:00:00',
                                  INTERVAL 1 DAY)
), trips AS (
    SELECT * FROM days JOIN trips_raw ON synced_at <= run_at AND trip_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_at, trip_id
                               ORDER BY created_at NULLS FIRST, load_seq) = 1
), payments AS (
    SELECT * FROM days JOIN payments_raw ON synced_at <= run_at AND payment_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_at, payment_id
                               ORDER BY created_at NULLS FIRST, load_seq) = 1
), paid AS (
    SELECT run_at, trip_id, count(*) AS attempts,
           count(*) FILTER (payment_status = 'success') AS successes,
           sum(amount - fee) FILTER (payment_status = 'success') AS net
    FROM payments GROUP BY ALL
)
SELECT run_at,
       (SELECT count(DISTINCT d.driver_id) FROM drivers_raw d
        WHERE d.driver_id >= 0 AND d.synced_at <= run_at) AS drivers,
       (SELECT count(DISTINCT r.rider_id) FROM riders_raw r
        WHERE r.rider_id >= 0 AND r.synced_at <= run_at) AS riders,
       count(trip_id) AS trips,
       count(*) FILTER (status = 'completed') AS completed_trips,
       count(*) FILTER (surge_multiplier > 10 OR attempts > 1
                        OR (status = 'completed' AND successes = 0)) AS flagged_trips,
       coalesce(sum(net), 0)::DECIMAL(38, 9) AS net_revenue
FROM days
LEFT JOIN trips USING (run_at)
LEFT JOIN paid USING (run_at, trip_id)
GROUP BY run_at
