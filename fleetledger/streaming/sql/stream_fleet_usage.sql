-- uses: freshest_leads, current_cars
SELECT day::DATE AS usage_date, car.id AS car_id, count(*) AS rentals_cnt
FROM freshest_leads JOIN current_cars car USING (plate),
     generate_series(rental_start::DATE, rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) AS days(day)
WHERE rental_end > rental_start
GROUP BY ALL
