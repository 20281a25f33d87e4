SELECT table_name,
       if(layer = 'staging' OR table_name IN ('int_trips', 'int_payments'), 1, 2)
           AS built_in_attempt,
       row_count, net_revenue
FROM warehouse_full_refresh
