WITH flagged AS (
    SELECT *, http_status = 200 AND NOT regexp_full_match(coalesce(body, ''), '[[:space:]]*') AS has_data
    FROM crm_responses
), ended AS (
    SELECT *, min(page) FILTER (http_status IN (200, 204) AND NOT has_data)
              OVER (PARTITION BY endpoint, extract_id) AS last_page
    FROM flagged
)
SELECT endpoint, extract_id, min(run_ts) AS run_ts, count(*) AS responses,
       count(*) FILTER (http_status = 429) AS throttled,
       min(last_page) AS end_page,
       count(DISTINCT page) FILTER (has_data) AS data_pages,
       count(DISTINCT page) FILTER (has_data AND page >= last_page) AS stray_pages,
       count(*) FILTER (has_data AND NOT json_valid(body)) AS invalid_bodies,
       arg_min(http_status, response_id) FILTER (http_status NOT IN (200, 204, 429)) AS error_status,
       CASE WHEN error_status IS NOT NULL THEN 'failed'
            WHEN end_page IS NULL THEN 'unfinished' ELSE 'complete' END AS outcome
FROM ended
GROUP BY endpoint, extract_id
