-- uses: current_cars
WITH seen AS (
    SELECT *, (SELECT max(run_ts) FROM car_snapshots s WHERE s.id = c.id) AS last_seen
    FROM current_cars c
)
SELECT id AS car_id, plate, model, last_seen, count(*) AS runs_missed
FROM seen JOIN (SELECT DISTINCT run_ts FROM car_snapshots)
  ON run_ts > valid_from AND (run_ts > last_seen) IS NOT FALSE
GROUP BY ALL
HAVING runs_missed >= 2
