WITH riders AS (
    SELECT * FROM run_cuts JOIN riders_raw ON synced_at <= cut AND rider_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_no, rider_id
                               ORDER BY created_at NULLS FIRST, load_seq) = 1
), rides AS (
    SELECT run_no, rider_id, count(*) AS trips, coalesce(sum(actual_fare), 0) AS fares,
           count(DISTINCT city_id) AS cities, max(requested_at) AS last_ride
    FROM trips_per_run WHERE status = 'completed' GROUP BY ALL
), contents AS (
    SELECT run_no, rider_id,
           row(signup_date, country, referral_code, created_at, trips, fares, cities, last_ride)
               AS content
    FROM riders
    LEFT JOIN rides USING (run_no, rider_id)
), changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY rider_id ORDER BY run_no)
)
SELECT *
FROM dim_riders
JOIN (SELECT rider_id, max(run_no) AS last_changed_run FROM changes GROUP BY ALL) USING (rider_id)
