WITH funnels AS (
    SELECT run_ts, unnest(json_extract(TRY_CAST(body AS JSON), '$._embedded.pipelines[*]')) AS funnel
    FROM status_responses
    WHERE http_status = 200
), statuses AS (
    SELECT *, unnest(json_extract(funnel, '$._embedded.statuses[*]')) AS status FROM funnels
)
SELECT run_ts,
       (status ->> 'id')::BIGINT AS status_id,
       (funnel ->> 'id')::BIGINT AS pipeline_id,
       funnel ->> 'name' AS pipeline_name,
       status ->> 'name' AS status_name,
       (status ->> 'sort')::INT AS status_sort,
       ((status -> 'is_archive')::TEXT = 'true'
           OR TRY_CAST((status -> 'is_archive')::TEXT AS DOUBLE) <> 0) IS TRUE AS is_archive
FROM statuses
