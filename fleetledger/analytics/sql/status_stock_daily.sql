WITH days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from), INTERVAL 1 DAY))::DATE
           AS stock_date
    FROM lead_history
), versions AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY id ORDER BY valid_from) AS next_from
    FROM lead_history
)
SELECT stock_date, status_id, count(*) AS leads, coalesce(sum(budget), 0) AS budget
FROM days JOIN versions ON valid_from::DATE <= stock_date AND next_from::DATE > stock_date
GROUP BY ALL
