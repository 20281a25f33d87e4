WITH paid AS (
    SELECT trip_id, sum(amount) AS paid
    FROM stg_payments WHERE payment_status = 'success' AND trip_id IS NOT NULL GROUP BY trip_id
), compared AS (
    SELECT coalesce(t.trip_id, p.trip_id) AS trip_id, t.trip_id IS NULL AS no_trip, actual_fare,
           coalesce(paid, 0) AS paid_amount, paid_amount - actual_fare AS difference
    FROM stg_trips t
    FULL JOIN paid p ON p.trip_id = t.trip_id
)
SELECT trip_id,
       CASE WHEN no_trip THEN 'no_trip' WHEN actual_fare IS NULL THEN 'no_fare'
            WHEN difference > 0 THEN 'overpaid' WHEN paid_amount = 0 THEN 'unpaid'
            ELSE 'underpaid' END AS finding,
       actual_fare, paid_amount, difference
FROM compared
WHERE difference IS DISTINCT FROM 0
