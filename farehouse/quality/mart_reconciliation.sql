WITH totals (measure, staged, mart) AS (
    SELECT 'driver_trips', count(*), (SELECT sum(driver_lifetime_trips)::BIGINT FROM dim_drivers)
    FROM completed_trips
    UNION ALL
    SELECT 'rider_trips', count(*), (SELECT sum(rider_total_trips)::BIGINT FROM dim_riders)
    FROM completed_trips
    UNION ALL
    SELECT 'driver_gross', sum(actual_fare), (SELECT sum(gross_revenue) FROM dim_drivers)
    FROM completed_trips
    UNION ALL
    SELECT 'rider_value', sum(actual_fare), (SELECT sum(rider_lifetime_value) FROM dim_riders)
    FROM completed_trips
    UNION ALL
    SELECT 'driver_net', sum(net), (SELECT sum(net_revenue) FROM dim_drivers)
    FROM completed_trips
    UNION ALL
    SELECT 'fact_net', sum(amount - fee), (SELECT sum(net_revenue) FROM facts_trips)
    FROM stg_payments WHERE payment_status = 'success'
)
SELECT measure,
       coalesce(staged, 0)::DECIMAL(38, 9) AS staged_total,
       coalesce(mart, 0)::DECIMAL(38, 9) AS mart_total,
       staged_total - mart_total AS difference
FROM totals
