SELECT nullif(translate(trim(referral_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS code,
       count(DISTINCT r.rider_id) AS signups,
       count(DISTINCT t.rider_id) AS converted_riders,
       converted_riders / signups AS conversion_rate,
       count(trip_id) AS completed_trips,
       coalesce(sum(actual_fare), 0) AS lifetime_value
FROM stg_riders r
LEFT JOIN completed_trips t ON t.rider_id = r.rider_id
GROUP BY 1
