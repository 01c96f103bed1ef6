-- uses: flatten_statuses
-- Every state that a status takes in the dictionary, and the run from which it holds.
WITH offered AS (
    SELECT *, '-infinity'::TIMESTAMP AS run_ts FROM status_dict
    UNION ALL BY NAME
    SELECT *, run_ts AS load_date FROM flatten_statuses WHERE status_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_ts, status_id) = 1
), states AS (
    SELECT *, json_array(pipeline_id, pipeline_name, status_name, status_sort, is_archive) AS state
    FROM offered
)
SELECT * EXCLUDE (state) FROM states
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY status_id ORDER BY run_ts)
