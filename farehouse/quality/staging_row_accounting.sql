-- The loader's columns are the last two fields.
WITH ranked AS (
    SELECT table_name, record_id, row_number() OVER by_id AS place,
           map_values(fields)[:-3] IS NOT DISTINCT FROM
               first_value(map_values(fields)[:-3]) OVER by_id AS like_kept
    FROM raw_records
    WINDOW by_id AS (PARTITION BY table_name, record_id ORDER BY first_by NULLS FIRST, load_seq)
)
SELECT table_name,
       count(*) AS raw_rows,
       count(*) FILTER (record_id IS NULL) AS null_key_rows,
       count(*) FILTER (record_id < 0) AS negative_key_rows,
       count(*) FILTER (record_id >= 0 AND place = 1) AS staged_rows,
       count(*) FILTER (record_id >= 0 AND place > 1 AND like_kept) AS repeated_rows,
       count(*) FILTER (record_id >= 0 AND NOT like_kept) AS conflicting_rows
FROM ranked
GROUP BY table_name
