WITH runs (run_at) AS (
    SELECT * FROM generate_series(TIMESTAMP '2026-04-30 01:00:00', TIMESTAMP '2026-05-20 01:00:00',
                                  INTERVAL 1 DAY)
), staged AS MATERIALIZED (
    SELECT run_at, table_name AS input, record_id, load_seq
    FROM (SELECT * EXCLUDE (fields), fields['synced_at']::TIMESTAMP AS synced_at FROM raw_records)
    JOIN runs ON least(synced_at, TIMESTAMP '2026-05-20 01:00:00') <= run_at AND record_id >= 0
    QUALIFY row_number() OVER (PARTITION BY run_at, table_name, record_id
                               ORDER BY first_by NULLS FIRST, load_seq) = 1
), fields AS (
    SELECT DISTINCT table_name AS input, load_seq,
           unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS value
    FROM raw_records
), trips AS (
    SELECT DISTINCT * FROM staged JOIN trips_raw USING (load_seq)
    WHERE input = 'trips_raw' AND status = 'completed'
), paid AS (
    SELECT run_at, trip_id FROM staged JOIN payments_raw USING (load_seq)
    WHERE input = 'payments_raw' AND payment_status = 'success'
), violations (run_at, input, record_id, load_seq, column_name, check_name) AS (
    SELECT s.*, column_name, 'not_null' FROM staged s JOIN fields USING (input, load_seq)
    WHERE value IS NULL AND column_name NOT IN ('referral_code', 'surge_multiplier')
    UNION ALL
    SELECT s.*, column_name, 'accepted_values'
    FROM staged s JOIN fields USING (input, load_seq) JOIN accepted_lists USING (input, column_name)
    WHERE NOT list_contains(accepted, value)
    UNION ALL
    SELECT s.*, column_name, 'relationships'
    FROM staged s JOIN fields USING (input, load_seq) JOIN table_links USING (input, column_name)
    ANTI JOIN staged p ON p.run_at = s.run_at AND p.input = parent AND p.record_id::VARCHAR = value
    WHERE value IS NOT NULL
    UNION ALL
    SELECT run_at, input, record_id, load_seq, 'trip_id', 'positive_duration'
    FROM trips WHERE dropoff_at < pickup_at + INTERVAL 60 SECOND
    UNION ALL
    SELECT run_at, input, record_id, load_seq, 'trip_id', 'has_payment'
    FROM trips ANTI JOIN paid USING (run_at, trip_id)
), streaks AS (
    SELECT input, column_name, check_name, record_id, min(run_at) AS opened_at,
           count(*)::INT AS failed_runs, max(run_at) + INTERVAL 1 DAY AS run_at,
           arg_max(load_seq, run_at) AS last_load_seq
    FROM (SELECT *, run_at - INTERVAL 1 DAY * row_number() OVER (
                        PARTITION BY input, column_name, check_name, record_id ORDER BY run_at
                    ) AS streak
          FROM violations)
    GROUP BY input, column_name, check_name, record_id, streak
)
SELECT 'stg_' || replace(input, '_raw', '') AS table_name, column_name, check_name, record_id,
       opened_at, failed_runs, staged.run_at AS cleared_at,
       CASE WHEN load_seq <> last_load_seq THEN 'own_row'
            WHEN load_seq = last_load_seq THEN 'related_row' END AS cleared_by
FROM streaks
LEFT JOIN staged USING (input, record_id, run_at)
