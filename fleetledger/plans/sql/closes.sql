-- The two loads: the first sees the rows valid at its time, the second the current ones.
SELECT * FROM (VALUES (TIMESTAMP '2025-08-01', false), (TIMESTAMP '2025-09-01', true)) AS t(run_ts, is_last)
