WITH records AS (
    SELECT * EXCLUDE (record_no, run_ts), run_ts AS load_date,
           json_array(*COLUMNS(* EXCLUDE (record_no, run_ts))) AS state
    FROM lead_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY record_no) = 1
), changes AS (
    SELECT * EXCLUDE (state) FROM records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY load_date)
)
SELECT * FROM changes QUALIFY load_date = max(load_date) OVER (PARTITION BY id)
