-- uses: lead_days
WITH shares AS (
    SELECT usage_date, model, budget, count(*) OVER rental AS days,
           usage_date = max(usage_date) OVER rental AS is_last,
           (trunc(budget * 100)::HUGEINT // days)::DECIMAL(34, 0) * 0.01 AS share
    FROM lead_days
    WHERE status_id = 901 AND budget IS NOT NULL
    WINDOW rental AS (PARTITION BY id)
)
SELECT usage_date, model, count(*) AS rentals,
       sum(IF(is_last, budget - (share * (days - 1))::DECIMAL(38, 6), share::DECIMAL(38, 6))) AS revenue
FROM shares
GROUP BY ALL
