-- The versions of one suspension have equally many other versions before them.
WITH versions AS (
    SELECT *, count(*) FILTER (driver_status IS DISTINCT FROM 'suspended')
                  OVER (PARTITION BY driver_id ORDER BY valid_from) AS spell
    FROM drivers_history_rebuild
), spells AS (
    SELECT driver_id, min(valid_from) AS suspended_at, max(valid_to) AS ends_at
    FROM versions WHERE driver_status = 'suspended' GROUP BY driver_id, spell
)
SELECT driver_id, suspended_at, nullif(ends_at, TIMESTAMP '9999-12-31') AS lifted_at,
       count(*) AS completed_trips, coalesce(sum(actual_fare), 0) AS gross_revenue
FROM spells JOIN stg_trips USING (driver_id)
WHERE status = 'completed' AND requested_at >= suspended_at AND requested_at < ends_at
GROUP BY ALL
