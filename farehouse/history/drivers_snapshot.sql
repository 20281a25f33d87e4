-- A driver's latest second never goes back, so each one that some run saw opens a version.
WITH seen AS (
    SELECT run_no, driver_id, city_id, onboarding_date, driver_status, vehicle_id,
           rating::DECIMAL(28, 9) AS rating, date_trunc('second', created_at) AS created_at,
           date_trunc('second', updated_at) AS changed_at
    FROM run_cuts JOIN drivers_raw ON synced_at <= cut
    WHERE driver_id >= 0 AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, driver_id ORDER BY changed_at DESC, load_seq) = 1
), opened AS (
    SELECT * FROM seen QUALIFY run_no = min(run_no) OVER (PARTITION BY driver_id, changed_at)
)
SELECT * EXCLUDE (run_no, changed_at), changed_at AS updated_at,
       driver_id || '@' || changed_at AS version_id, changed_at AS valid_from,
       lead(changed_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY driver_id ORDER BY changed_at)
           AS valid_to
FROM opened
