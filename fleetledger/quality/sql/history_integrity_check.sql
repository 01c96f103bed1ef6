WITH versions AS (
    SELECT 'car' AS entity, id, valid_from, valid_to, is_current FROM car_history
    UNION ALL SELECT 'client', id, valid_from, valid_to, is_current FROM client_history
    UNION ALL SELECT 'lead', id, valid_from, valid_to, is_current FROM lead_history
), placed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entity, id ORDER BY valid_from) AS next_from,
           bool_or(is_current) OVER (PARTITION BY entity, id) AS has_current
    FROM versions
), tested AS (
    SELECT entity, id, valid_from, unnest([
        IF(valid_to < next_from, 'gap', NULL),
        IF(coalesce(valid_to, 'infinity') > next_from, 'overlap', NULL),
        IF(valid_to <= valid_from, 'empty_period', NULL),
        IF(is_current <> (valid_to IS NULL), 'flag_mismatch', NULL),
        IF(is_current AND next_from IS NOT NULL, 'stale_current', NULL),
        IF(next_from IS NULL AND NOT has_current, 'no_current', NULL)
    ]) AS problem
    FROM placed
)
SELECT * FROM tested WHERE problem IS NOT NULL
