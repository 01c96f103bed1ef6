SELECT * FROM car_history WHERE is_current
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY id)
