WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH))
           + INTERVAL 1 MONTH AS as_of
    FROM lead_history
)
SELECT as_of, id AS lead_id, valid_from, status_id, plate, license, rental_start, rental_end, budget
FROM months JOIN lead_history ON valid_from <= as_of AND (valid_to > as_of) IS NOT FALSE
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY as_of, id)
