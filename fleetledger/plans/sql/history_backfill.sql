-- uses: lead_observations
WITH counted AS (
    SELECT * FROM lead_observations
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY stored DESC) = 1
), versions AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT * EXCLUDE (valid_to, is_current, load_date, stored, state),
       lead(valid_from) OVER by_time AS valid_to,
       lead(valid_from) OVER by_time IS NULL AS is_current,
       IF(stored, 'history', 'snapshot') AS origin
FROM versions
WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
