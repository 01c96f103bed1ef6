-- uses: clients_at_closes
WITH states AS (
    SELECT * EXCLUDE (valid_from, valid_to, is_current, load_date, run_ts, is_last),
           min(run_ts) AS load_date
    FROM clients_at_closes GROUP BY ALL
)
SELECT * FROM states QUALIFY load_date = max(load_date) OVER (PARTITION BY id)
