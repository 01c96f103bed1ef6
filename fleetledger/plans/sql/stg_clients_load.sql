-- uses: landed_fields, counted_responses
SELECT id, texts[883521] AS gender, texts[883523] AS phone, texts[883525] AS email,
       texts[883527] AS nationality, times[883529]::DATE AS birth_date,
       texts[883531] AS license, texts[883533] AS client_name, run_ts AS load_date
FROM landed_fields SEMI JOIN counted_responses USING (response_id)
WHERE endpoint = 'catalog_8527' AND id IS NOT NULL
  AND (texts[883529] IS NULL) = (birth_date IS NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts, response_id, pos) = 1
