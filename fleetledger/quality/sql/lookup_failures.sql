-- uses: current_leads, current_cars, current_clients
WITH tried AS (
    SELECT 'car' AS lookup, coalesce(plate, '') AS key_value, budget,
           (SELECT count(*) FROM current_cars c WHERE c.plate = l.plate) AS holders,
           EXISTS (FROM car_history c WHERE c.plate = l.plate) AS ever_held
    FROM current_leads l
    UNION ALL
    SELECT 'client', coalesce(license, ''), budget,
           (SELECT count(*) FROM current_clients c WHERE c.license = l.license),
           EXISTS (FROM client_history c WHERE c.license = l.license)
    FROM current_leads l
    UNION ALL
    SELECT 'status', coalesce(status_id::TEXT, ''), budget,
           (SELECT count(*) FROM status_dict s WHERE s.status_id = l.status_id), false
    FROM current_leads l
)
SELECT lookup, key_value,
       CASE WHEN key_value = '' THEN 'blank' WHEN holders > 1 THEN 'ambiguous'
            WHEN ever_held THEN 'outdated' ELSE 'unknown' END AS reason,
       count(*) AS leads, coalesce(sum(budget), 0) AS budget
FROM tried
WHERE key_value = '' OR holders <> 1
GROUP BY ALL
