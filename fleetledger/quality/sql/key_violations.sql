-- uses: current_cars, current_clients
WITH records AS (
    SELECT 'car_id' AS rule, run_ts, record_no, id FROM car_snapshots
    UNION SELECT 'client_id', run_ts, record_no, id FROM client_snapshots
    UNION SELECT 'lead_id', run_ts, record_no, id FROM lead_snapshots
), held AS (
    SELECT 'car_plate' AS rule, plate AS key_value FROM current_cars
    UNION ALL SELECT 'client_license', license FROM current_clients
)
SELECT rule, run_ts, id::TEXT AS key_value, count(*) AS n
FROM records GROUP BY rule, run_ts, id HAVING n > 1 OR id IS NULL
UNION ALL
SELECT rule, NULL, key_value, count(*) AS n
FROM held WHERE key_value <> '' GROUP BY rule, key_value HAVING n > 1
