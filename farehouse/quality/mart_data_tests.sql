WITH ids AS (
    SELECT 'facts_trips' AS table_name, 'trip_id' AS column_name, trip_id AS id FROM facts_trips
    UNION ALL SELECT 'dim_drivers', 'driver_id', driver_id FROM dim_drivers
    UNION ALL SELECT 'dim_riders', 'rider_id', rider_id FROM dim_riders
    UNION ALL SELECT 'dim_cities', 'city_id', city_id FROM dim_cities
), mentions AS (
    SELECT unnest(['driver_id', 'rider_id', 'city_id']) AS column_name,
           unnest([driver_id, rider_id, city_id]) AS id
    FROM facts_trips
), counts AS (
    SELECT table_name, column_name, 'not_null' AS check_name, count(*) - count(id) AS violations
    FROM ids GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(*) FILTER (times > 1)
    FROM (SELECT *, count(id) AS times FROM ids GROUP BY ALL) GROUP BY ALL
    UNION ALL
    SELECT 'facts_trips', column_name, 'relationships', count(id) FILTER (table_name IS NULL)
    FROM mentions LEFT JOIN ids USING (column_name, id) GROUP BY ALL
)
SELECT *, violations = 0 AS passed FROM counts
