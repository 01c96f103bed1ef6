WITH versions AS (
    SELECT date_trunc('week', valid_from)::DATE AS week, status_id,
           coalesce(budget, 0) AS amount,
           coalesce(status_id, 0) NOT IN (901, 902) AS is_open,
           lag(is_open) OVER earlier AS was_open,
           lag(amount) OVER earlier AS old_amount,
           lead(week) OVER earlier AS next_week
    FROM lead_history
    WINDOW earlier AS (PARTITION BY id ORDER BY valid_from)
), weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week_start
    FROM versions
), closings AS (
    SELECT week_start, coalesce(sum(amount), 0) AS closing_budget, count(week) AS open_leads
    FROM weeks
    LEFT JOIN versions
           ON is_open AND week <= week_start AND (next_week IS NULL OR next_week > week_start)
    GROUP BY week_start
)
SELECT week_start,
       lag(closing_budget, 1, 0) OVER (ORDER BY week_start) AS opening_budget,
       coalesce(sum(amount) FILTER (is_open AND was_open IS NULL), 0) AS new_budget,
       coalesce(sum(amount) FILTER (is_open AND NOT was_open), 0) AS reopened_budget,
       coalesce(sum(amount - old_amount) FILTER (was_open), 0) AS repriced_budget,
       coalesce(sum(amount) FILTER (was_open AND status_id = 901), 0) AS won_budget,
       coalesce(sum(amount) FILTER (was_open AND status_id = 902), 0) AS lost_budget,
       closing_budget, open_leads
FROM closings LEFT JOIN versions ON week = week_start
GROUP BY week_start, closing_budget, open_leads
