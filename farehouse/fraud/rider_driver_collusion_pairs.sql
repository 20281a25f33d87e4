SELECT rider_id, driver_id, count(*) AS pair_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY rider_id) AS rider_share,
       count(*) / sum(count(*)) OVER (PARTITION BY driver_id) AS driver_share,
       count(*) FILTER (flagged) AS flagged_trips,
       coalesce(sum(actual_fare), 0) AS gross_revenue
FROM shared_trips
WHERE status = 'completed'
GROUP BY rider_id, driver_id
QUALIFY pair_trips >= 5 AND rider_share >= 0.5
