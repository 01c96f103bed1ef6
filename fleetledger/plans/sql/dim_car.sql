-- uses: cars_at_closes
WITH states AS (
    SELECT id, model, color, year, plate, vin, dailyrate, min(run_ts) AS load_date
    FROM cars_at_closes GROUP BY ALL
)
SELECT * FROM states QUALIFY load_date = max(load_date) OVER (PARTITION BY id)
