-- uses: current_leads, current_clients
WITH renters AS (
    SELECT license,
           (SELECT IF(count(*) = 1, min(id), NULL) FROM current_clients c WHERE c.license = l.license)
               AS client_id,
           max(created_at) AS last_booked, count(*) AS rentals, coalesce(sum(budget), 0) AS spend
    FROM current_leads l
    WHERE status_id = 901 AND license <> ''
    GROUP BY license
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_booked) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM renters
