-- uses: stg_leads_load, stg_cars_load, stg_clients_load, status_states
WITH runs AS (
    SELECT DISTINCT run_ts FROM crm_responses
), resolved AS (
    SELECT l.id AS lead_id, car.id AS car_id, client.id AS client_id, l.status_id,
           (SELECT status_name FROM status_states s
            WHERE s.status_id = l.status_id AND s.run_ts <= runs.run_ts
            ORDER BY s.run_ts DESC LIMIT 1) AS status_name,
           created_at, updated_at, rental_start, rental_end, budget,
           l.dailyrate AS dailyrate_text, run_ts AS load_date
    FROM runs
    JOIN stg_leads_load l ON l.load_date <= run_ts
    LEFT JOIN stg_cars_load car ON car.plate = nullif(l.plate, '') AND car.load_date <= run_ts
    LEFT JOIN stg_clients_load client
           ON client.license = nullif(l.license, '') AND client.load_date <= run_ts
    QUALIFY count(*) OVER (PARTITION BY run_ts, l.id) = 1
), changes AS (
    SELECT * FROM resolved
    QUALIFY json_array(car_id, client_id, status_name) IS DISTINCT FROM
            lag(json_array(car_id, client_id, status_name)) OVER (PARTITION BY lead_id ORDER BY load_date)
)
SELECT * FROM changes QUALIFY load_date = max(load_date) OVER (PARTITION BY lead_id)
