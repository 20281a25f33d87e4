WITH steps (step_no, step, rows_written, failed_checks, violations) AS (
    SELECT 1, 'ingest', count(*), NULL, NULL FROM raw_records
    UNION ALL
    SELECT CASE layer WHEN 'staging' THEN 2 WHEN 'intermediate' THEN 4 ELSE 6 END,
           'build_' || layer, sum(row_count)::BIGINT, NULL, NULL
    FROM warehouse_full_refresh GROUP BY layer
    UNION ALL
    SELECT 3, 'test_staging', NULL, count(*) FILTER (NOT passed), coalesce(sum(violations), 0)::BIGINT
    FROM staging_data_tests
    UNION ALL
    SELECT 5, 'test_intermediate', NULL, least(count(*), 1), count(*)
    FROM assert_no_negative_revenue
), reached AS (
    SELECT * FROM steps WHERE step_no <= ALL (SELECT step_no FROM steps WHERE violations > 0)
)
SELECT step_no, steps.step,
       CASE WHEN reached.step IS NULL THEN 'skipped' WHEN reached.violations > 0 THEN 'failed'
            ELSE 'success' END AS state,
       reached.rows_written, reached.failed_checks, reached.violations
FROM steps
LEFT JOIN reached USING (step_no)
