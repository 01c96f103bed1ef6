-- uses: freshest_leads, current_cars, current_clients
SELECT l.id AS lead_id, car.id AS car_id, client.id AS client_id, status_id, status_name,
       created_at, updated_at, rental_start, rental_end, budget,
       l.dailyrate AS dailyrate_text, run_ts AS load_date
FROM freshest_leads l
LEFT JOIN current_cars car ON car.plate = nullif(l.plate, '')
LEFT JOIN current_clients client ON client.license = nullif(l.license, '')
LEFT JOIN status_dict USING (status_id)
QUALIFY count(*) OVER (PARTITION BY l.id) = 1
