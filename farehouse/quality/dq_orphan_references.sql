SELECT table_name, record_id, column_name, value::BIGINT AS missing_id
FROM cells
WHERE layer = 'staging' AND orphan
