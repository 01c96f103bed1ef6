WITH seen AS (
    SELECT id, updated_at, status_id, budget, valid_from AS seen_at, NULL AS record_no FROM lead_history
    UNION
    SELECT id, updated_at, status_id, budget, run_ts, record_no FROM lead_snapshots WHERE id IS NOT NULL
), states AS (
    SELECT id AS lead_id, updated_at AS effective_from,
           lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS effective_to,
           first(status_id ORDER BY seen_at, record_no NULLS FIRST) AS status_id,
           first(budget ORDER BY seen_at, record_no NULLS FIRST) AS budget,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings
    FROM seen
    GROUP BY id, updated_at
)
SELECT *, EXISTS (FROM states n WHERE n.lead_id = s.lead_id AND n.effective_from > s.effective_from
                                  AND n.first_seen < s.first_seen) AS out_of_order
FROM states s
