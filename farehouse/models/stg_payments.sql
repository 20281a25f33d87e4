SELECT * EXCLUDE (load_seq, synced_at)
         REPLACE (amount::DECIMAL(28, 9) AS amount, fee::DECIMAL(28, 9) AS fee)
FROM payments_raw
WHERE payment_id >= 0
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY created_at NULLS FIRST, load_seq) = 1
