-- uses: live_rentals
WITH reaches AS (
    SELECT *, max(rental_end) OVER (PARTITION BY license, plate ORDER BY rental_start, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM live_rentals
    WHERE license <> '' AND plate <> ''
), chains AS (
    SELECT *, count(*) FILTER (rental_start > reach)
              OVER (PARTITION BY license, plate ORDER BY rental_start, id) AS chain
    FROM reaches
)
SELECT first(id ORDER BY rental_start, id) AS first_lead_id, license, plate,
       min(rental_start) AS chain_start, max(rental_end) AS chain_end, count(*) AS leads,
       coalesce(sum(budget), 0) AS budget
FROM chains
GROUP BY license, plate, chain
