-- uses: landed_leads, counted_responses
-- Each lead's first good record of each run.
SELECT * EXCLUDE (response_id, pos, endpoint, run_ts, times_readable), run_ts AS load_date
FROM landed_leads SEMI JOIN counted_responses USING (response_id)
WHERE endpoint = 'leads_9877710' AND times_readable
  AND id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY response_id, pos) = 1
