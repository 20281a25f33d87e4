SELECT *
FROM (VALUES ('driver_status_events_raw', 'driver_id', 'drivers_raw'),
             ('payments_raw', 'trip_id', 'trips_raw'),
             ('trips_raw', 'rider_id', 'riders_raw'),
             ('trips_raw', 'driver_id', 'drivers_raw'),
             ('trips_raw', 'city_id', 'cities_raw')
     ) AS links (input, column_name, parent)
