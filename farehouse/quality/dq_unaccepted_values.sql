SELECT table_name, column_name, value AS bad_value,
       count(*) AS row_count, min(record_id) AS first_record_id
FROM cells
WHERE layer = 'staging' AND unaccepted
GROUP BY ALL
