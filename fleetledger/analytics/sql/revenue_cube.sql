-- uses: current_leads
SELECT grouping(month_start, model, status_name)::INT AS rollup_level, month_start, model, status_name,
       count(*) AS leads, count(DISTINCT nullif(license, '')) AS renters,
       coalesce(sum(budget), 0) AS budget
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start FROM current_leads)
LEFT JOIN status_dict USING (status_id)
GROUP BY CUBE (month_start, model, status_name)
HAVING leads > 0
