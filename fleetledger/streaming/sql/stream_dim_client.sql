-- uses: current_clients
WITH candidates AS (
    SELECT * EXCLUDE (valid_from, valid_to, is_current, load_date), valid_from AS as_of
    FROM current_clients
    UNION ALL BY NAME
    SELECT * RENAME (run_ts AS as_of) FROM client_snapshots WHERE id IS NOT NULL
)
SELECT * EXCLUDE (record_no) FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, record_no NULLS FIRST) = 1
