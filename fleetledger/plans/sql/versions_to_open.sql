-- uses: current_leads
WITH newest AS (
    SELECT * FROM lead_snapshots
    WHERE id IS NOT NULL AND run_ts = (SELECT max(run_ts) FROM lead_snapshots)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1
), filled AS (
    SELECT id, coalesce(COLUMNS('name|model|plate|dailyrate|license'), ''),
           coalesce(COLUMNS('status_id|budget'), -1)::TEXT,
           coalesce(epoch_us(COLUMNS('_at$|^rental_')), 0)::TEXT
    FROM (SELECT * FROM newest UNION ALL BY NAME SELECT * FROM current_leads)
), differing AS (
    SELECT id, attribute
    FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (id)) INTO NAME attribute VALUE text)
    GROUP BY ALL HAVING count(DISTINCT text) > 1
)
SELECT n.id, IF(c.id IS NULL, 'new', 'changed') AS kind, record_no, c.valid_from AS closes_valid_from,
       (SELECT string_agg(attribute, ',' ORDER BY attribute) FROM differing d WHERE d.id = n.id)
           AS changed_columns
FROM newest n LEFT JOIN current_leads c ON c.id = n.id
WHERE c.id IS NULL OR n.id IN (SELECT id FROM differing)
