-- uses: leads_at_closes, cars_at_closes
SELECT day::DATE AS usage_date, car.id AS car_id, plate, count(*) AS rentals_cnt, true AS is_rented,
       run_ts
FROM leads_at_closes JOIN cars_at_closes car USING (run_ts, plate),
     generate_series(rental_start::DATE, rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) AS days(day)
WHERE rental_end > rental_start
GROUP BY ALL
