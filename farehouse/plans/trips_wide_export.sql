SELECT trip_id, date_trunc('month', requested_at)::DATE AS trip_month, status, actual_fare,
       f.net_revenue, city_name, rating AS driver_rating, driver_lifetime_trips,
       r.country AS rider_country, rider_lifetime_value
FROM facts_trips f
LEFT JOIN dim_cities USING (city_id)
LEFT JOIN dim_drivers USING (driver_id)
LEFT JOIN dim_riders r USING (rider_id)
