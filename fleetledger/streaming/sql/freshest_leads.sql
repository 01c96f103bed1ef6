SELECT * FROM lead_snapshots WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, record_no) = 1
