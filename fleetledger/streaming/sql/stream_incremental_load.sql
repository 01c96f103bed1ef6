SELECT * EXCLUDE (record_no, run_ts), run_ts AS load_date
FROM lead_snapshots WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
