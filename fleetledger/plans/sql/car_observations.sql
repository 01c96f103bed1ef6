-- Stored versions and each run's first record of an id, with a `state` in which fillers are nulls.
SELECT *, json_array(
    [coalesce(x, '') FOR x IN [model, color, plate, vin]],
    [coalesce(x, -1)::TEXT FOR x IN [year, dailyrate]]
) AS state
FROM (
    SELECT *, true AS stored FROM car_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_no, run_ts), run_ts AS valid_from, run_ts AS load_date, false AS stored
    FROM car_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY record_no) = 1
)
