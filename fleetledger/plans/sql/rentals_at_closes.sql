-- uses: leads_at_closes, cars_at_closes, clients_at_closes
SELECT l.id AS lead_id, car.id AS car_id, client.id AS client_id, status_id, status_name,
       created_at, updated_at, rental_start, rental_end, budget,
       l.dailyrate AS dailyrate_text, l.run_ts
FROM leads_at_closes l
LEFT JOIN cars_at_closes car ON car.run_ts = l.run_ts AND car.plate = nullif(l.plate, '')
LEFT JOIN clients_at_closes client
       ON client.run_ts = l.run_ts AND client.license = nullif(l.license, '')
LEFT JOIN status_dict USING (status_id)
QUALIFY count(*) OVER (PARTITION BY l.run_ts, l.id) = 1
