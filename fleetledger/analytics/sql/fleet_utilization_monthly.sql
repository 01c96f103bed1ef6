-- uses: fleet_calendar, current_cars
SELECT date_trunc('month', usage_date)::DATE AS month_start, model, count(DISTINCT car_id) AS cars,
       count(*) AS available_days, count(*) FILTER (is_rented) AS rented_days,
       rented_days / available_days AS utilization
FROM fleet_calendar JOIN current_cars ON id = car_id
GROUP BY month_start, model
