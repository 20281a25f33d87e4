WITH payments AS (
    SELECT * FROM run_cuts JOIN payments_raw ON synced_at <= cut AND payment_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_no, payment_id
                               ORDER BY created_at NULLS FIRST, load_seq) = 1
), paid AS (
    SELECT run_no, trip_id, sum(if(payment_status = 'success', amount - fee, 0)) AS net,
           count(*) FILTER (payment_status = 'success') AS successes,
           count(*) FILTER (payment_status = 'failed') AS failures, count(*) > 1 AS several
    FROM payments GROUP BY ALL
), contents AS (
    SELECT run_no, trip_id,
           row(city_id, driver_id, rider_id, vehicle_id, pickup_at, dropoff_at, requested_at,
               status, payment_method, is_corporate IS TRUE, (surge_multiplier > 10) IS TRUE,
               actual_fare, net, successes, failures, several) AS content
    FROM trips_per_run
    LEFT JOIN paid USING (run_no, trip_id)
), changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY trip_id ORDER BY run_no)
)
SELECT *
FROM facts_trips
JOIN (SELECT trip_id, max(run_no) AS last_changed_run FROM changes GROUP BY ALL) USING (trip_id)
