WITH states AS (
    SELECT *, json_array(name, status_id, created_at, model, plate, dailyrate, client_name, license,
                         rental_start, rental_end, budget::TEXT) AS state
    FROM lead_history
), breaks AS (
    SELECT *, (lag(valid_to) OVER by_time = valid_from AND lag(state) OVER by_time = state)
              IS NOT TRUE AS breaks
    FROM states
    WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
), stretches AS (
    SELECT *, count_if(breaks) OVER (PARTITION BY id ORDER BY valid_from) AS stretch FROM breaks
)
SELECT * EXCLUDE (state, breaks, stretch) REPLACE (
           min(s.valid_from) OVER merged AS valid_from,
           arg_min(s.load_date, s.valid_from) OVER merged AS load_date
       ),
       count(*) OVER merged AS versions
FROM stretches s
WINDOW merged AS (PARTITION BY id, stretch)
QUALIFY s.valid_from = max(s.valid_from) OVER merged
