WITH active_leads AS (
    SELECT id FROM lead_history WHERE updated_at >= '2025-04-01' OR rental_end >= '2025-04-01'
), active_clients AS (
    SELECT id FROM client_history
    WHERE valid_from >= '2025-04-01'
       OR license != '' AND license IN (SELECT license FROM lead_history SEMI JOIN active_leads USING (id))
), kept_leads AS (
    SELECT id FROM active_leads
    UNION
    SELECT id FROM lead_history
    WHERE license != ''
      AND license IN (SELECT license FROM client_history SEMI JOIN active_clients USING (id))
), versions AS (
    SELECT 'client' AS entity, id, valid_from, id NOT IN (FROM active_clients) AS erased,
           client_name, license, phone, email, birth_date
    FROM client_history
    UNION ALL BY NAME
    SELECT 'lead' AS entity, id, valid_from, id NOT IN (FROM kept_leads) AS erased, client_name, license
    FROM lead_history
)
SELECT entity, id, valid_from, erased,
       IF(erased, NULL, client_name) AS client_name, IF(erased, NULL, license) AS license,
       IF(erased, NULL, phone) AS phone, IF(erased, NULL, email) AS email,
       IF(erased, NULL, birth_date) AS birth_date
FROM versions
