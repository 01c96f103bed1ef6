-- uses: current_leads
WITH leads AS (
    SELECT id AS lead_id, coalesce(rental_start, created_at) AS as_of, plate, license FROM current_leads
), cars AS (
    SELECT lead_id, as_of, count(DISTINCT id) AS car_matches,
           IF(car_matches = 1, min(id), NULL) AS car_id,
           IF(car_matches = 1, arg_max_null(dailyrate, valid_from), NULL) AS car_dailyrate
    FROM leads l LEFT JOIN car_history h
      ON h.plate = nullif(l.plate, '') AND valid_from <= as_of AND coalesce(valid_to, 'infinity') > as_of
    GROUP BY lead_id, as_of
), clients AS (
    SELECT lead_id, count(DISTINCT id) AS client_matches,
           IF(client_matches = 1, min(id), NULL) AS client_id,
           IF(client_matches = 1, arg_max_null(client_name, valid_from), NULL) AS client_name
    FROM leads l LEFT JOIN client_history h
      ON h.license = nullif(l.license, '')
     AND valid_from <= as_of AND coalesce(valid_to, 'infinity') > as_of
    GROUP BY lead_id
)
SELECT * FROM cars JOIN clients USING (lead_id)
