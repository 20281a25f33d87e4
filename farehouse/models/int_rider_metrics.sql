SELECT r.*,
       coalesce(sum(actual_fare), 0) AS rider_lifetime_value,
       count(trip_id) AS rider_total_trips,
       if(count(trip_id) > 0, count(DISTINCT city_id), NULL) AS count_cities_visited,
       max(requested_at) AS last_ride_date
FROM stg_riders r
LEFT JOIN completed_trips t ON t.rider_id = r.rider_id
GROUP BY ALL
