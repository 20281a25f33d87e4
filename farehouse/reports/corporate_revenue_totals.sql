SELECT if(grouping(trip_month) = 0, 'M', '-') || if(grouping(city_id) = 0, 'C', '-')
           || if(grouping(corporate_trip_flag) = 0, 'F', '-') AS grouped_by,
       trip_month, city_id, corporate_trip_flag, count(*) AS trips,
       count(DISTINCT rider_id) AS riders, coalesce(sum(actual_fare), 0) AS gross_revenue,
       sum(net) AS net_revenue
FROM (SELECT *, date_trunc('month', requested_at)::DATE AS trip_month,
             if(is_corporate, 'Y', 'N') AS corporate_trip_flag
      FROM completed_trips WHERE requested_at IS NOT NULL)
GROUP BY CUBE (trip_month, city_id, corporate_trip_flag)
HAVING count(*) > 0
