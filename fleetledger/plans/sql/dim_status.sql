SELECT * REPLACE (
    IF(load_date < '2025-08-01', TIMESTAMP '2025-08-01', TIMESTAMP '2025-09-01') AS load_date
)
FROM status_dict
