WITH visible AS (
    SELECT * FROM driver_status_events_raw JOIN run_cuts ON synced_at <= cut AND event_id >= 0
), staged AS (
    SELECT * FROM visible
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id
                               ORDER BY event_timestamp NULLS FIRST, load_seq) = 1
), merged AS (
    -- Runs 2 and 3 both start from a target that is staged in full, by run 1 and by the refresh.
    SELECT * FROM visible v
    WHERE (SELECT max(event_timestamp) IS NULL OR v.event_timestamp > max(event_timestamp)
           FROM staged WHERE run_no = v.run_no - 1)
    QUALIFY row_number() OVER (PARTITION BY run_no, event_id
                               ORDER BY event_timestamp NULLS FIRST, load_seq) = 1
), before AS (
    SELECT event_id, arg_max(struct_pack(driver_id, status, event_timestamp), run_no) AS old
    FROM merged WHERE run_no <= 2 GROUP BY event_id
), refreshed AS (
    SELECT event_id, struct_pack(driver_id, status, event_timestamp) AS fresh
    FROM staged WHERE run_no = 2
), after AS (
    SELECT event_id, struct_pack(driver_id, status, event_timestamp) AS late
    FROM merged WHERE run_no = 3
)
SELECT event_id, unnest(coalesce(late, fresh)),
       CASE WHEN fresh IS NULL THEN NULL WHEN old IS NULL THEN 'recovered'
            WHEN old IS DISTINCT FROM fresh THEN 'corrected' ELSE 'unchanged' END AS refresh_effect,
       late IS NOT NULL AS merged_after
FROM refreshed LEFT JOIN before USING (event_id) FULL JOIN after USING (event_id)
