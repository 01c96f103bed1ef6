-- uses: current_leads
SELECT l.*, day::DATE AS usage_date
FROM current_leads l,
     generate_series(rental_start::DATE, rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) AS days(day)
WHERE rental_end > rental_start
