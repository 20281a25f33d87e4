SELECT table_name, record_id, column_name
FROM cells
WHERE layer = 'staging' AND required AND value IS NULL
