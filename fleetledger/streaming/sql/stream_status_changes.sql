WITH accepted AS (
    SELECT DISTINCT id, updated_at, status_id
    FROM lead_snapshots r
    WHERE id IS NOT NULL AND NOT EXISTS (
        FROM lead_snapshots e
        WHERE e.id = r.id AND e.record_no < r.record_no AND e.updated_at >= r.updated_at)
), entries AS (
    SELECT * FROM accepted
    WINDOW edits AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER edits = 1 OR status_id IS DISTINCT FROM lag(status_id) OVER edits
)
SELECT id AS lead_id, updated_at AS change_ts, lag(status_id) OVER stays AS from_status_id,
       status_id AS to_status_id,
       (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER stays) + 500000) // 1000000
           AS seconds_in_status
FROM entries
WINDOW stays AS (PARTITION BY id ORDER BY updated_at)
QUALIFY from_status_id IS NOT NULL
