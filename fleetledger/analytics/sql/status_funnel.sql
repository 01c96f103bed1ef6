WITH stages AS (
    SELECT status_id, (row_number() OVER (ORDER BY status_sort, status_id))::INT AS stage_no
    FROM status_dict
    WHERE pipeline_id = 9877710 AND status_sort IS NOT NULL AND NOT is_archive AND status_id <> 902
), leads AS (
    SELECT date_trunc('month', min(created_at))::DATE AS cohort_month, list(stage_no) AS visited,
           max(stage_no) AS furthest
    FROM lead_history LEFT JOIN stages USING (status_id)
    GROUP BY id
), counts AS (
    SELECT cohort_month, stage_no, status_id, count(*) AS cohort_leads,
           count(*) FILTER (list_contains(visited, stage_no)) AS seen,
           count(*) FILTER (furthest >= stage_no) AS reached
    FROM leads, stages
    GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached, 1, cohort_leads) OVER by_stage, 0) AS conversion
FROM counts
WINDOW by_stage AS (PARTITION BY cohort_month ORDER BY stage_no)
