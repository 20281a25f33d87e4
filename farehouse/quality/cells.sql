-- One row per record and source column, of the raw and of the staged tables, with its faults.
WITH records AS (
    SELECT 'raw' AS layer, table_name AS input, table_name, record_id, fields FROM raw_records
    UNION ALL
    SELECT 'staging', table_name, 'stg_' || replace(table_name, '_raw', ''), record_id, fields
    FROM raw_records
    WHERE record_id >= 0
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id
                               ORDER BY first_by NULLS FIRST, load_seq) = 1
), ids AS (
    SELECT DISTINCT layer, input AS parent, record_id::VARCHAR AS value, true AS known FROM records
)
SELECT layer, table_name, record_id, column_name, value, is_key, accepted, parent,
       column_name NOT IN ('referral_code', 'surge_multiplier') AS required,
       NOT list_contains(accepted, value) AS unaccepted,
       parent IS NOT NULL AND value IS NOT NULL AND known IS NULL AS orphan
FROM (SELECT *, column_name = map_keys(fields)[1] AS is_key
      FROM (SELECT *, unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS value
            FROM records))
LEFT JOIN accepted_lists USING (input, column_name)
LEFT JOIN table_links USING (input, column_name)
LEFT JOIN ids USING (layer, parent, value)
WHERE column_name NOT IN ('load_seq', 'synced_at')
