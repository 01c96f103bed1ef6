WITH deliveries AS (
    SELECT 'car' AS entity, run_ts, record_no, id FROM car_snapshots
    UNION ALL SELECT 'client', run_ts, record_no, id FROM client_snapshots
    UNION ALL SELECT 'lead', run_ts, record_no, id FROM lead_snapshots
)
SELECT entity, run_ts, count(*) AS delivered, count(DISTINCT record_no) AS extracted,
       count(DISTINCT record_no) FILTER (id IS NULL) AS rejected,
       count(DISTINCT id) FILTER (run_ts = first_run) AS inserted,
       extracted - rejected - inserted AS skipped
FROM (SELECT *, min(run_ts) OVER (PARTITION BY entity, id) AS first_run FROM deliveries)
GROUP BY entity, run_ts
