-- The first report is made at the cut of the second run.
WITH payments AS (
    SELECT * FROM run_cuts JOIN payments_raw ON synced_at <= cut AND payment_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_no, payment_id
                               ORDER BY created_at NULLS FIRST, load_seq) = 1
), paid AS (
    SELECT run_no, trip_id, sum(amount - fee)::DECIMAL(38, 9) AS net
    FROM payments WHERE payment_status = 'success' GROUP BY ALL
), reports AS (
    SELECT city_id, requested_at::DATE AS trip_date,
           count(*) FILTER (run_no = 2) AS trips_before,
           count(*) FILTER (run_no = 3) AS trips_after,
           coalesce(sum(net) FILTER (run_no = 2), 0) AS net_before,
           coalesce(sum(net) FILTER (run_no = 3), 0) AS net_after
    FROM trips_per_run
    LEFT JOIN paid USING (run_no, trip_id)
    WHERE status = 'completed' AND requested_at < TIMESTAMP '2026-05-10'
    GROUP BY ALL
)
SELECT *, net_after - net_before AS net_change
FROM reports
WHERE trips_before <> trips_after OR net_before <> net_after
