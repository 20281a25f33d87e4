-- The greatest visible id is always taken, so it is the cursor after each run.
WITH seen AS (
    SELECT table_name, run_no, cut,
           count(*) FILTER (synced_at <= cut) AS visible,
           max(record_id) FILTER (synced_at <= cut) AS cursor_id,
           list(record_id) FILTER (synced_at <= cut) AS ids
    FROM (SELECT table_name, record_id, fields['synced_at']::TIMESTAMP AS synced_at
          FROM raw_records)
    JOIN run_cuts ON true
    GROUP BY ALL
), appended AS (
    SELECT *, if(old_cursor IS NULL, visible - old_visible,
                 len(list_filter(ids, lambda id: id > old_cursor))) AS rows_appended
    FROM (SELECT *, lag(cursor_id) OVER runs AS old_cursor, lag(visible, 1, 0) OVER runs AS old_visible
          FROM seen
          WINDOW runs AS (PARTITION BY table_name ORDER BY run_no))
)
SELECT table_name, run_no, rows_appended,
       (visible - sum(rows_appended) OVER (PARTITION BY table_name ORDER BY run_no))::BIGINT
           AS rows_missed,
       cursor_id
FROM appended
