SELECT payment_id, trip_id, amount, currency,
       first_value(payment_id) OVER same_charge AS original_payment_id,
       date_sub('second', first_value(created_at) OVER same_charge, created_at) AS seconds_after
FROM stg_payments
WHERE payment_status = 'success' AND trip_id IS NOT NULL AND amount IS NOT NULL
WINDOW same_charge AS (PARTITION BY trip_id, amount, currency
                       ORDER BY created_at NULLS FIRST, payment_id)
QUALIFY row_number() OVER same_charge > 1
