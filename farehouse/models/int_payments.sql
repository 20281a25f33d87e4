SELECT trip_id,
       sum(if(payment_status = 'success', amount - fee, 0)) AS net_revenue,
       count(*) FILTER (payment_status = 'success') AS successful_payments,
       count(*) FILTER (payment_status = 'failed') AS failed_payments,
       if(count(*) > 1, 'Y', 'N') AS duplicate_payment_flag
FROM stg_payments
GROUP BY trip_id
