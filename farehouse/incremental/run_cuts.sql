SELECT *
FROM (VALUES (1, TIMESTAMP '2026-04-30 01:00:00'),
             (2, TIMESTAMP '2026-05-10 01:00:00'),
             (3, TIMESTAMP 'infinity')) AS runs (run_no, cut)
