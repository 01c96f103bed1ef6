-- uses: counted_responses
SELECT endpoint, extract_id, page, response_id, run_ts, attempt, strlen(body) AS body_bytes
FROM counted_responses
QUALIFY row_number() OVER (PARTITION BY endpoint, extract_id, page ORDER BY attempt, response_id) = 1
