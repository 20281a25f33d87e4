SELECT rider_id, rider_lifetime_value, row_number() OVER by_value AS place,
       (1 + 10 * (row_number() OVER by_value - 1) // count(*) OVER ())::INT AS decile,
       sum(rider_lifetime_value) OVER by_value AS running_value
FROM dim_riders
WINDOW by_value AS (ORDER BY rider_lifetime_value DESC, rider_id)
