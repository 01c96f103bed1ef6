WITH texts AS (
    SELECT id, valid_from,
           COLUMNS(* EXCLUDE (id, updated_at, valid_from, valid_to, is_current, load_date))::TEXT
    FROM lead_history
), changes AS (
    SELECT *, lag(text) OVER by_time AS old_text,
           column_name IN ('created_at', 'rental_start', 'rental_end') AS is_time
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id, valid_from))))
    WINDOW by_time AS (PARTITION BY id, column_name ORDER BY valid_from)
    QUALIFY row_number() OVER by_time > 1 AND old_text IS DISTINCT FROM text
)
SELECT id AS lead_id, valid_from AS change_ts, column_name,
       IF(is_time, old_text[:19], old_text) AS old_value, IF(is_time, text[:19], text) AS new_value
FROM changes
