-- uses: loadable_leads
WITH states AS (
    SELECT id, status_id, load_date, json_array(
        [coalesce(x, '') FOR x IN [name, model, plate, dailyrate, client_name, license]],
        [coalesce(x, -1)::TEXT FOR x IN [status_id, budget]],
        [coalesce(epoch_us(x), 0) FOR x IN [created_at, updated_at, rental_start, rental_end]]
    ) AS state
    FROM loadable_leads
), versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY load_date)
)
SELECT id AS lead_id, load_date AS change_ts,
       lag(status_id) OVER runs AS from_status_id, status_id AS to_status_id,
       (epoch_us(load_date) - epoch_us(lag(load_date) OVER runs) + 500000) // 1000000 AS dwell_seconds,
       load_date
FROM versions
WINDOW runs AS (PARTITION BY id ORDER BY load_date)
QUALIFY from_status_id IS NOT NULL AND from_status_id IS DISTINCT FROM to_status_id
