-- uses: landed_fields
SELECT response_id, pos, endpoint, run_ts, id,
       record ->> 'name' AS name,
       TRY_CAST(record ->> 'status_id' AS BIGINT) AS status_id,
       make_timestamp(trunc(TRY_CAST(record ->> 'created_at' AS DOUBLE))::BIGINT * 1000000) AS created_at,
       make_timestamp(trunc(TRY_CAST(record ->> 'updated_at' AS DOUBLE))::BIGINT * 1000000) AS updated_at,
       texts[884377] AS model, texts[884379] AS plate, texts[884381] AS dailyrate,
       texts[884383] AS client_name, texts[884385] AS license,
       times[883843] AS rental_start, times[883845] AS rental_end,
       TRY_CAST(record ->> 'price' AS DECIMAL(38, 6)) AS budget,
       (texts[883843] IS NULL) = (rental_start IS NULL)
           AND (texts[883845] IS NULL) = (rental_end IS NULL) AS times_readable
FROM landed_fields
WHERE starts_with(endpoint, 'leads_')
