WITH versions AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY id ORDER BY valid_from) AS next_from,
           max(valid_from) OVER () AS last_load
    FROM lead_history
), views AS (
    SELECT *, unnest([0, 1, 7, 14, 28]) AS days_ahead
    FROM versions,
         generate_series(rental_start::DATE, rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) AS days(day)
    WHERE rental_end > rental_start AND status_id IS DISTINCT FROM 902
)
SELECT day::DATE AS usage_date, model, days_ahead, count(*) AS bookings
FROM views
WHERE day - to_days(days_ahead) BETWEEN valid_from AND last_load
  AND day - to_days(days_ahead) < next_from
GROUP BY ALL
