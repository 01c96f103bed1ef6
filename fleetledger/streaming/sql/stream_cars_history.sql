-- uses: car_observations
WITH versions AS (
    SELECT * FROM car_observations WHERE NOT stored
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT * EXCLUDE (valid_to, is_current, load_date, stored, state),
       lead(valid_from) OVER by_time AS valid_to, lead(valid_from) OVER by_time IS NULL AS is_current
FROM versions
WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
