-- uses: current_leads
SELECT id AS lead_id,
       CASE WHEN coalesce(rental_start, rental_end) IS NULL THEN 'no_dates'
            WHEN rental_start IS NULL THEN 'no_start'
            WHEN rental_end IS NULL THEN 'no_end'
            WHEN rental_end < rental_start THEN 'reversed'
            WHEN rental_end = rental_start THEN 'empty'
            WHEN rental_end > rental_start + INTERVAL 365 DAY THEN 'too_long' END AS problem,
       status_id, plate, rental_start, rental_end
FROM current_leads
WHERE problem IS NOT NULL
