WITH activity AS (
    SELECT driver_id, d.city_id, list(DISTINCT date_trunc('month', requested_at)::TIMESTAMP) AS months
    FROM stg_drivers d
    JOIN completed_trips USING (driver_id)
    WHERE requested_at IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT city_id, month, list_contains(months, month) AS active, list_min(months) = month AS is_new,
           list_contains(months, month - INTERVAL 1 MONTH) AS was_active
    FROM (SELECT *, unnest(generate_series(list_min(months),
                                           (SELECT max(list_max(months)) FROM activity),
                                           INTERVAL 1 MONTH)) AS month
          FROM activity)
)
SELECT city_id, month::DATE AS activity_month,
       count(*) FILTER (active) AS active_drivers,
       count(*) FILTER (is_new) AS new_drivers,
       count(*) FILTER (active AND was_active) AS retained_drivers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returned_drivers,
       count(*) FILTER (NOT active) AS churned_drivers
FROM states
WHERE active OR was_active
GROUP BY ALL
