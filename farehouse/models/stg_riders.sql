SELECT rider_id, signup_date, country, referral_code, created_at
FROM riders_raw
WHERE rider_id >= 0
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY created_at NULLS FIRST, load_seq) = 1
