-- uses: car_observations
WITH compared AS (
    SELECT * FROM car_observations
    QUALIFY IF(stored, is_current,
               (valid_from > max(valid_from) FILTER (stored) OVER (PARTITION BY id)) IS NOT FALSE)
), opened AS (
    SELECT * FROM compared
    QUALIFY NOT stored AND state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
), versions AS (
    SELECT *, (SELECT min(o.valid_from) FROM opened o
               WHERE o.id = v.id AND o.valid_from > v.valid_from
                 AND v.is_current IS NOT FALSE) AS closed_at
    FROM (SELECT * FROM car_observations WHERE stored UNION ALL SELECT * FROM opened) v
)
SELECT * EXCLUDE (stored, state, closed_at) REPLACE (
    coalesce(closed_at, valid_to) AS valid_to,
    is_current IS NOT FALSE AND closed_at IS NULL AS is_current
)
FROM versions
