WITH cohorts AS (
    SELECT rider_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_riders
    FROM stg_riders
)
SELECT cohort_month, date_diff('month', cohort_month, requested_at::DATE)::INT AS months_since,
       cohort_riders, count(DISTINCT rider_id) AS active_riders,
       active_riders / cohort_riders AS retention, coalesce(sum(actual_fare), 0) AS gross_revenue
FROM cohorts
JOIN completed_trips USING (rider_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
