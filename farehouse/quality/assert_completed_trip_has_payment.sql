SELECT trip_id FROM stg_trips WHERE status = 'completed'
EXCEPT
SELECT trip_id FROM stg_payments WHERE payment_status = 'success'
