WITH edits AS (
    SELECT * FROM lead_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY record_no) = 1
)
SELECT date_trunc('hour', updated_at) AS window_start, status_id, count(*) AS edits,
       count(*) FILTER (updated_at = created_at) AS new_leads, coalesce(sum(budget), 0) AS budget
FROM edits
GROUP BY ALL
