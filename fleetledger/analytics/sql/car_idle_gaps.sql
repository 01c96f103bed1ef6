-- uses: live_rentals
WITH returns AS (
    SELECT plate, rental_end AS idle_from, min(id) AS previous_lead_id
    FROM live_rentals r
    WHERE plate <> '' AND NOT EXISTS (
        FROM live_rentals o
        WHERE o.plate = r.plate AND o.rental_start <= r.rental_end AND o.rental_end > r.rental_end)
    GROUP BY ALL
)
SELECT plate, idle_from, rental_start AS idle_to,
       (epoch_us(idle_to) - epoch_us(idle_from)) // 1000000 AS idle_seconds,
       previous_lead_id, id AS next_lead_id
FROM returns JOIN live_rentals USING (plate)
WHERE rental_start > idle_from
QUALIFY row_number() OVER (PARTITION BY plate, idle_from ORDER BY rental_start, id) = 1
