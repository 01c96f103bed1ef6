WITH delays AS (
    SELECT valid_from::DATE AS load_day,
           floor((epoch_us(valid_from) - epoch_us(updated_at)) * 0.000001::DECIMAL(18, 6))::BIGINT AS delay
    FROM lead_history
), days AS (
    SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM delays
)
SELECT load_day, count(delay) AS versions, count(*) FILTER (delay > 172800) AS late_versions,
       list(delay ORDER BY delay)[(versions + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * versions + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM days LEFT JOIN delays USING (load_day)
GROUP BY load_day
