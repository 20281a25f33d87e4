SELECT *
FROM (VALUES ('trips_raw', 'status', ['completed', 'cancelled', 'no_show']),
             ('trips_raw', 'payment_method', ['card', 'wallet', 'cash']),
             ('payments_raw', 'payment_status', ['success', 'failed']),
             ('payments_raw', 'payment_provider', ['stripe', 'paypal']),
             ('drivers_raw', 'driver_status', ['active', 'suspended', 'inactive']),
             ('driver_status_events_raw', 'status', ['online', 'offline'])
     ) AS lists (input, column_name, accepted)
