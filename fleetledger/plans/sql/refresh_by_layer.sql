-- uses: fact_rentals, dict_status_leads
-- Only a changed status name makes the second load of the facts restamp a row.
SELECT rental.* REPLACE (
    renamed.status_name AS status_name,
    IF(renamed.status_name IS DISTINCT FROM rental.status_name,
       TIMESTAMP '2025-09-15', TIMESTAMP '2025-09-13') AS load_date
)
FROM fact_rentals rental LEFT JOIN dict_status_leads renamed ON renamed.status_id = rental.status_id
