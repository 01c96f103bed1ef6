-- All eight tables are worked out twice, as they are and as they are `undone`, and then compared.
WITH stored AS (
    SELECT 'lead' AS entity, * RENAME (dailyrate AS dailyrate_text) FROM lead_history
    UNION ALL BY NAME SELECT 'car' AS entity, * FROM car_history
    UNION ALL BY NAME SELECT 'client' AS entity, * FROM client_history
), remaining AS (
    SELECT *, valid_to >= '2025-08-25'
              AND valid_from = max(valid_from) OVER (PARTITION BY entity, id) AS reopened
    FROM stored
    WHERE valid_from < '2025-08-25'
), versions AS (
    SELECT false AS undone, * FROM stored
    UNION ALL
    SELECT true, * EXCLUDE (reopened) REPLACE (
        IF(reopened, NULL, valid_to) AS valid_to, IF(reopened, true, is_current) AS is_current
    )
    FROM remaining
), standing AS (
    SELECT * EXCLUDE (valid_from, valid_to, is_current, load_date) FROM versions WHERE is_current
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY undone, entity, id)
),
leads AS (FROM standing WHERE entity = 'lead'),
cars AS (FROM standing WHERE entity = 'car'),
clients AS (FROM standing WHERE entity = 'client'),
contents (undone, table_name, id, key_ts, content) AS (
    SELECT undone, entity || '_history', id, valid_from, json_array(valid_to, is_current)
    FROM versions
    UNION ALL
    SELECT undone, 'dim_car', id, NULL, json_array(model, color, year, plate, vin, dailyrate::TEXT)
    FROM cars
    UNION ALL
    SELECT undone, 'dim_client', id, NULL,
           json_array(gender, phone, email, nationality, birth_date, license, client_name)
    FROM clients
    UNION ALL
    SELECT l.undone, 'fact_rentals', l.id, NULL,
           json_array(car.id, client.id, l.status_id, l.created_at, l.updated_at, l.rental_start,
                      l.rental_end, l.budget::TEXT, l.dailyrate_text)
    FROM leads l
    LEFT JOIN cars car ON car.undone = l.undone AND car.plate = nullif(l.plate, '')
    LEFT JOIN clients client ON client.undone = l.undone AND client.license = nullif(l.license, '')
    QUALIFY count(*) OVER (PARTITION BY l.undone, l.id) = 1
    UNION ALL
    SELECT undone, 'fact_lead_status_change', id, valid_from, json_array(status_id)
    FROM versions
    WHERE entity = 'lead'
    WINDOW earlier AS (PARTITION BY undone, id ORDER BY valid_from)
    QUALIFY lag(status_id) OVER earlier IS NOT NULL
        AND lag(status_id) OVER earlier IS DISTINCT FROM status_id
    UNION ALL
    SELECT undone, 'fact_fleet_usage_day', car.id, day, json_array(plate, count(*))
    FROM leads l JOIN cars car USING (undone, plate),
         generate_series(l.rental_start::DATE, l.rental_end - INTERVAL 1 SECOND, INTERVAL 1 DAY) days(day)
    WHERE l.rental_end > l.rental_start
    GROUP BY undone, car.id, day, plate
)
SELECT table_name, id, key_ts,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(undone) THEN 'inserted' ELSE 'deleted' END AS action
FROM contents
GROUP BY table_name, id, key_ts
HAVING count(DISTINCT content) = count(*)
