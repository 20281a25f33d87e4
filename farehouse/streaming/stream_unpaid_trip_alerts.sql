SELECT DISTINCT trip_id, dropoff_at, dropoff_at + INTERVAL 1 HOUR AS due_at
FROM trips_raw t
WHERE trip_id >= 0 AND status = 'completed' AND synced_at <= dropoff_at + INTERVAL 48 HOUR
  AND NOT EXISTS (
      SELECT 1 FROM payments_raw p
      WHERE p.trip_id = t.trip_id AND payment_id >= 0 AND payment_status = 'success'
        AND p.synced_at <= p.created_at + INTERVAL 48 HOUR
        AND p.created_at BETWEEN dropoff_at - INTERVAL 1 HOUR AND dropoff_at + INTERVAL 1 HOUR)
