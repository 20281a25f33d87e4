WITH first_arrivals AS (
    SELECT * FROM payments_raw
    WHERE payment_id >= 0 AND synced_at <= created_at + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY synced_at, load_seq) = 1
)
SELECT payment_provider,
       time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(back) AS period_start,
       count(*) AS attempts, count(*) FILTER (payment_status = 'failed') AS failures,
       failures / attempts AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM first_arrivals)
GROUP BY 1, 2
