-- Every value as text, with '' for null and its filler.
WITH texts AS (
    SELECT 'car' AS entity, id, run_ts, record_no, coalesce(COLUMNS('model|color|plate|vin'), ''),
           coalesce(nullif(COLUMNS('year|dailyrate'), -1)::TEXT, '')
    FROM car_snapshots
    UNION ALL BY NAME
    SELECT 'client' AS entity, id, run_ts, record_no,
           coalesce(COLUMNS('gender|phone|email|nationality|license|client_name'), ''),
           coalesce(nullif(birth_date, '1900-01-01')::TEXT, '') AS birth_date
    FROM client_snapshots
    UNION ALL BY NAME
    SELECT 'lead' AS entity, id, run_ts, record_no,
           coalesce(COLUMNS('name|model|plate|dailyrate|license'), ''),
           coalesce(nullif(COLUMNS('status_id|budget'), -1)::TEXT, ''),
           coalesce(nullif(COLUMNS('_at$|^rental_'), '1970-01-01')::TEXT, '')
    FROM lead_snapshots
), ends AS (
    SELECT entity, column_name, first(text ORDER BY run_ts, record_no) AS staged,
           first(text ORDER BY run_ts DESC, record_no) AS latest
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (entity, id, run_ts, record_no))
          INTO NAME column_name VALUE text)
    WHERE id IS NOT NULL
    GROUP BY entity, column_name, id
)
SELECT entity, column_name, count(*) AS ids, count(*) FILTER (staged <> latest) AS outdated,
       count(*) FILTER (staged = '' AND latest <> '') AS filled_in
FROM ends
GROUP BY ALL
