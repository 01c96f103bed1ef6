-- uses: ods_leads_hist, ods_cars_hist
WITH leads AS (
    SELECT * FROM ods_leads_hist WHERE is_current
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY id)
), cars AS (
    SELECT * FROM ods_cars_hist WHERE is_current
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY id)
)
SELECT day::DATE AS usage_date, cars.id AS car_id, plate, count(*) AS rentals_cnt, true AS is_rented,
       TIMESTAMP '2025-09-08' AS load_date
FROM leads JOIN cars USING (plate),
     generate_series(rental_start::DATE, rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) AS days(day)
WHERE rental_end > rental_start
GROUP BY ALL
