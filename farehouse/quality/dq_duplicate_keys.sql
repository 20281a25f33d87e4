-- The loader's columns are the last two fields.
SELECT table_name, record_id, count(*) AS row_count,
       count(DISTINCT map_values(fields)[:-3]) AS versions
FROM raw_records
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
