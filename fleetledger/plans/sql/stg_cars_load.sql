-- uses: landed_fields, counted_responses
SELECT id, texts[883383] AS model, texts[883385] AS color,
       TRY_CAST(trunc(numbers[883387]) AS INT) AS year,
       texts[883389] AS plate, texts[883391] AS vin, numbers[883393] AS dailyrate,
       run_ts AS load_date
FROM landed_fields SEMI JOIN counted_responses USING (response_id)
WHERE endpoint = 'catalog_8525' AND id IS NOT NULL
  AND (texts[883387] IS NULL) = (year IS NULL) AND (texts[883393] IS NULL) = (dailyrate IS NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts, response_id, pos) = 1
