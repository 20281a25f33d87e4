SELECT *,
       if(status = 'completed' AND successful_payments = 0, 'Y', 'N')
           AS failed_payment_on_completed_trip
FROM int_trips
LEFT JOIN int_payments USING (trip_id)
