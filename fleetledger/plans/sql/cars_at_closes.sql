-- uses: closes
SELECT * FROM car_history
JOIN closes ON IF(is_last, is_current, valid_from <= run_ts AND (valid_to > run_ts) IS NOT FALSE)
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY run_ts, id)
