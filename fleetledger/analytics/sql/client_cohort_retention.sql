-- uses: current_leads
WITH bookings AS (
    SELECT license, budget,
           date_trunc('month', min(created_at) OVER (PARTITION BY license))::DATE AS cohort_month,
           date_diff('month', cohort_month, created_at) AS months_since,
           date_diff('month', cohort_month, max(created_at) OVER ()) AS months_in_all
    FROM current_leads
    WHERE status_id = 901 AND license <> ''
), grid AS (
    SELECT cohort_month, count(DISTINCT license) AS cohort_size,
           unnest(generate_series(0, max(months_in_all))) AS months_since
    FROM bookings
    GROUP BY cohort_month
), months AS (
    SELECT cohort_month, months_since::INT AS months_since, cohort_size,
           count(DISTINCT license) AS active_renters, active_renters / cohort_size AS retention,
           coalesce(sum(budget), 0) AS spend
    FROM grid LEFT JOIN bookings USING (cohort_month, months_since)
    GROUP BY cohort_month, months_since, cohort_size
)
SELECT *, sum(spend) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_spend
FROM months
