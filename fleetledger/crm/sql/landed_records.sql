-- Every record of every sound page, whatever became of its extract.
WITH lists AS (
    SELECT response_id, endpoint, run_ts,
           CASE WHEN starts_with(endpoint, 'catalog_') THEN json_extract(page, '$._embedded.elements[*]')
                WHEN starts_with(endpoint, 'leads_') THEN json_extract(page, '$._embedded.leads[*]')
           END AS records
    FROM (SELECT * EXCLUDE (page), TRY_CAST(body AS JSON) AS page FROM crm_responses)
    WHERE http_status = 200
)
SELECT *, TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       json_extract(record, '$.custom_fields_values[*]') AS entries
FROM (SELECT response_id, endpoint, run_ts,
             (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS record
      FROM lists)
