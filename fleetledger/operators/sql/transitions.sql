SELECT id AS lead_id,
       valid_from AS change_ts,
       lag(status_id) OVER versions AS from_status_id,
       status_id AS to_status_id,
       (epoch_us(valid_from) - epoch_us(lag(valid_from) OVER versions) + 500000) // 1000000
           AS dwell_seconds
FROM lead_history
WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
QUALIFY from_status_id IS NOT NULL AND from_status_id IS DISTINCT FROM to_status_id
