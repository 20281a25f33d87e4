SELECT driver_id, city_id, rating, total_driver_revenue
FROM stg_drivers
JOIN (SELECT driver_id, sum(if(payment_status = 'success', amount - fee, 0))
                        FILTER (payment_id IS NOT NULL) AS total_driver_revenue
      FROM stg_trips
      LEFT JOIN stg_payments USING (trip_id)
      WHERE status = 'completed'
      GROUP BY driver_id) USING (driver_id)
ORDER BY total_driver_revenue DESC NULLS LAST, driver_id
LIMIT 10
