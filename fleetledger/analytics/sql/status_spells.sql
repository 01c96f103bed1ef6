WITH breaks AS (
    SELECT *, row_number() OVER by_time = 1
              OR status_id IS DISTINCT FROM lag(status_id) OVER by_time AS breaks
    FROM lead_history
    WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
), stays AS (
    SELECT id, spell_no::INT AS spell_no, status_id, min(valid_from) AS entered_at, count(*) AS versions
    FROM (SELECT *, count_if(breaks) OVER (PARTITION BY id ORDER BY valid_from) AS spell_no FROM breaks)
    GROUP BY ALL
)
SELECT s.id AS lead_id, s.spell_no, s.status_id, s.entered_at, n.entered_at AS left_at,
       n.status_id AS next_status_id,
       (epoch_us(n.entered_at) - epoch_us(s.entered_at) + 500000) // 1000000 AS seconds_in_status,
       s.versions
FROM stays s LEFT JOIN stays n ON n.id = s.id AND n.spell_no = s.spell_no + 1
