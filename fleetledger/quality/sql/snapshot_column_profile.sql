WITH cells AS (
    SELECT run_ts,
           unnest(['name', 'model', 'plate', 'dailyrate', 'client_name', 'license', 'status_id',
                   'budget', 'created_at', 'updated_at', 'rental_start', 'rental_end']) AS column_name,
           unnest([name, model, plate, dailyrate, client_name, license, status_id::TEXT, budget::TEXT,
                   created_at::TEXT, updated_at::TEXT, rental_start::TEXT, rental_end::TEXT]) AS text,
           unnest(repeat([''], 6) || ['-1', '-1.000000'] || repeat(['1970-01-01 00:00:00'], 4)) AS filler
    FROM (SELECT DISTINCT * FROM lead_snapshots)
), profile AS (
    SELECT run_ts, column_name, count(*) AS records, count(*) FILTER (text IS NULL) AS null_values,
           count(*) FILTER (text = filler) AS filler_values, count(DISTINCT text) AS distinct_values,
           (records - null_values - filler_values) / records AS fill_rate
    FROM cells
    GROUP BY run_ts, column_name
)
SELECT *, fill_rate - lag(fill_rate) OVER (PARTITION BY column_name ORDER BY run_ts) AS fill_rate_change
FROM profile
