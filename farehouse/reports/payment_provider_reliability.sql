WITH attempts AS (
    SELECT *, EXISTS (SELECT 1 FROM stg_payments later
                      WHERE later.trip_id = p.trip_id AND later.payment_status = 'success'
                        AND later.created_at > p.created_at) AS paid_later
    FROM stg_payments p
    WHERE created_at IS NOT NULL
)
SELECT created_at::DATE AS payment_date, payment_provider, currency, count(*) AS attempts,
       count(*) FILTER (payment_status = 'success') AS successes,
       count(*) FILTER (payment_status = 'failed') AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate,
       count(*) FILTER (payment_status = 'failed' AND paid_later) AS recovered_failures,
       coalesce(sum(amount) FILTER (payment_status = 'success'), 0) AS amount_collected,
       coalesce(sum(fee) FILTER (payment_status = 'success'), 0) AS fees_paid
FROM attempts
GROUP BY 1, 2, 3
