-- uses: current_leads, current_cars
WITH cars AS (
    SELECT * FROM current_cars WHERE plate <> '' QUALIFY count(*) OVER (PARTITION BY plate) = 1
), earnings AS (
    SELECT date_trunc('month', rental_start)::DATE AS month_start, cars.model, cars.id AS car_id,
           count(*) AS rentals, sum(budget) AS revenue
    FROM current_leads JOIN cars USING (plate)
    WHERE status_id = 901 AND rental_start IS NOT NULL AND budget IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, model,
       (row_number() OVER (PARTITION BY month_start, model ORDER BY revenue DESC, car_id))::INT AS place,
       car_id, rentals, revenue
FROM earnings
QUALIFY place <= 3
