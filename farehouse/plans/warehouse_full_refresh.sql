SELECT 'staging' AS layer, 'stg_cities' AS table_name, count(*) AS row_count,
       NULL::DECIMAL(38, 9) AS net_revenue
FROM stg_cities
UNION ALL SELECT 'staging', 'stg_drivers', count(*), NULL FROM stg_drivers
UNION ALL SELECT 'staging', 'stg_riders', count(*), NULL FROM stg_riders
UNION ALL SELECT 'staging', 'stg_trips', count(*), NULL FROM stg_trips
UNION ALL SELECT 'staging', 'stg_payments', count(*), NULL FROM stg_payments
UNION ALL SELECT 'staging', 'stg_driver_status_events', count(*), NULL FROM stg_driver_status_events
UNION ALL SELECT 'intermediate', 'int_trips', count(*), NULL FROM int_trips
UNION ALL SELECT 'intermediate', 'int_payments', count(*), sum(net_revenue) FROM int_payments
UNION ALL SELECT 'intermediate', 'int_trips_enriched', count(*), sum(net_revenue)
          FROM int_trips_enriched
UNION ALL SELECT 'intermediate', 'int_driver_metrics', count(*), sum(net_revenue)
          FROM int_driver_metrics
UNION ALL SELECT 'intermediate', 'int_rider_metrics', count(*), NULL FROM int_rider_metrics
UNION ALL SELECT 'marts', 'facts_trips', count(*), sum(net_revenue) FROM facts_trips
UNION ALL SELECT 'marts', 'dim_drivers', count(*), sum(net_revenue) FROM dim_drivers
UNION ALL SELECT 'marts', 'dim_riders', count(*), NULL FROM dim_riders
UNION ALL SELECT 'marts', 'dim_cities', count(*), NULL FROM dim_cities
