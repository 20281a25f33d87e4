WITH counts AS (
    SELECT layer, table_name, column_name, 'not_null' AS check_name,
           count(*) - count(value) AS violations
    FROM cells WHERE required GROUP BY ALL
    UNION ALL
    SELECT layer, table_name, column_name, 'accepted_values', count(*) FILTER (unaccepted)
    FROM cells WHERE accepted IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT layer, table_name, column_name, 'relationships', count(*) FILTER (orphan)
    FROM cells WHERE parent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT layer, table_name, column_name, 'unique', count(*) FILTER (times > 1)
    FROM (SELECT layer, table_name, column_name, value, count(value) AS times
          FROM cells WHERE is_key GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, violations = 0 AS passed FROM counts
