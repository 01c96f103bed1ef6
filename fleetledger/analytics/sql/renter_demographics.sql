-- uses: current_leads, current_clients
WITH clients AS (
    SELECT * FROM current_clients WHERE license <> '' QUALIFY count(*) OVER (PARTITION BY license) = 1
)
SELECT CASE WHEN birth_date > '1900-01-01' AND birth_date <= created_at::DATE
            THEN (strftime(created_at, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 100000 * 10
       END AS age_decade,
       nullif(lower(trim(gender, ' ')), '') AS gender,
       nullif(lower(trim(nationality, ' ')), '') AS nationality,
       count(*) AS rentals, count(DISTINCT clients.id) AS renters, coalesce(sum(budget), 0) AS revenue
FROM current_leads JOIN clients USING (license)
WHERE status_id = 901
GROUP BY 1, 2, 3
