-- uses: lead_days
SELECT id AS lead_id, usage_date, plate,
       (row_number() OVER (PARTITION BY id ORDER BY usage_date))::INT AS day_no,
       (epoch_us(least(rental_end, usage_date + INTERVAL 1 DAY))
           - epoch_us(greatest(rental_start, usage_date::TIMESTAMP))) // 1000000 AS occupied_seconds
FROM lead_days
