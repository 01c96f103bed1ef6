-- The successful responses below the end of an extract that hasn't failed.
SELECT * FROM crm_responses
WINDOW whole AS (PARTITION BY endpoint, extract_id)
QUALIFY http_status = 200
    AND bool_and(http_status IN (200, 204, 429)) OVER whole
    AND (page < min(page) FILTER (
            http_status = 204
            OR http_status = 200 AND regexp_full_match(coalesce(body, ''), '[[:space:]]*')
        ) OVER whole) IS NOT FALSE
