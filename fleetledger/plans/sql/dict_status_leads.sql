-- uses: status_states
SELECT * EXCLUDE (run_ts) FROM status_states
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY status_id)
