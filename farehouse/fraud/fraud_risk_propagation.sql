WITH RECURSIVE sides AS (
    SELECT 'rider' AS member_type, rider_id AS member_id, driver_id AS other_id, flagged
    FROM shared_trips
    UNION ALL
    SELECT 'driver', driver_id, rider_id, flagged FROM shared_trips
), risks AS (
    SELECT 0 AS step, member_type, member_id, count(*) AS trips, avg(flagged::INT) AS own_share,
           avg(flagged::INT) AS risk
    FROM sides GROUP BY 2, 3
    UNION ALL
    SELECT step + 1, s.member_type, s.member_id, count(*), avg(flagged::INT),
           (avg(flagged::INT) + avg(risk)) / 2
    FROM sides s
    JOIN risks r ON r.member_id = s.other_id AND r.member_type <> s.member_type
    WHERE step < 10
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (step) FROM risks WHERE step = 10
