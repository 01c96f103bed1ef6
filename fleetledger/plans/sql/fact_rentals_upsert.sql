-- uses: rentals_at_closes
SELECT * FROM (SELECT * EXCLUDE (run_ts), min(run_ts) AS load_date FROM rentals_at_closes GROUP BY ALL)
QUALIFY load_date = max(load_date) OVER (PARTITION BY lead_id)
