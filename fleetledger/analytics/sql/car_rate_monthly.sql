WITH prices AS (
    SELECT *, lead(valid_from, 1, '2025-09-01') OVER (PARTITION BY id ORDER BY valid_from) AS stood_until
    FROM car_history
    WHERE valid_from < '2025-09-01'
), months AS (
    SELECT *, epoch_us(least(stood_until, month + INTERVAL 1 MONTH))
              - epoch_us(greatest(valid_from, month)) AS weight
    FROM prices,
         generate_series(date_trunc('month', valid_from), stood_until, INTERVAL 1 MONTH) AS starts(month)
)
SELECT id AS car_id, month::DATE AS month_start,
       sum(dailyrate::DOUBLE * weight) / sum(weight) AS avg_rate,
       min(dailyrate) AS min_rate, max(dailyrate) AS max_rate,
       arg_max(dailyrate, valid_from) AS closing_rate
FROM months
WHERE dailyrate >= 0 AND weight > 0
GROUP BY ALL
