WITH RECURSIVE links AS (
    SELECT rider_id, driver_id, count(*) AS trips
    FROM shared_trips WHERE flagged GROUP BY ALL HAVING count(*) >= 2
), reach (driver_id, origin) AS (
    SELECT driver_id, driver_id FROM links
    UNION
    SELECT onward.driver_id, origin
    FROM reach
    JOIN links via ON via.driver_id = reach.driver_id
    JOIN links onward ON onward.rider_id = via.rider_id
    WHERE origin < onward.driver_id
), placed AS (
    SELECT * FROM links
    JOIN (SELECT driver_id, min(origin) AS ring_id FROM reach GROUP BY ALL) USING (driver_id)
), members AS (
    SELECT 'rider' AS member_type, rider_id AS member_id, ring_id FROM placed
    UNION
    SELECT 'driver', driver_id, ring_id FROM placed
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size,
       (SELECT sum(trips) FROM placed WHERE placed.ring_id = members.ring_id)::BIGINT
           AS ring_flagged_trips
FROM members
