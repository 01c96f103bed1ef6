-- uses: lead_days, current_cars
WITH calendar AS (
    SELECT id AS car_id, plate, unnest(generate_series(
        (SELECT min(valid_from)::DATE FROM car_history h WHERE h.id = c.id),
        (SELECT max(valid_from) FROM lead_history), INTERVAL 1 DAY))::DATE AS usage_date
    FROM current_cars c
), counted AS (
    SELECT car_id, usage_date, count(id) AS rentals_cnt, rentals_cnt > 0 AS is_rented
    FROM calendar
    LEFT JOIN (FROM lead_days WHERE plate <> '' AND status_id IS DISTINCT FROM 902)
        USING (plate, usage_date)
    GROUP BY car_id, usage_date
)
SELECT *, (usage_date - coalesce(max(usage_date) FILTER (is_rented) OVER so_far,
                                 min(usage_date) OVER so_far - 1))::INT AS idle_streak
FROM counted
WINDOW so_far AS (PARTITION BY car_id ORDER BY usage_date)
