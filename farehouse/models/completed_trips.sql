-- The completed trips, each with amount minus fee over its successful payments, 0 if none.
SELECT t.*,
       (SELECT coalesce(sum(amount - fee), 0)
        FROM stg_payments p
        WHERE p.trip_id = t.trip_id AND payment_status = 'success') AS net
FROM stg_trips t
WHERE status = 'completed'
