-- uses: live_rentals
-- A date's peak is first reached at its midnight or when a rental starts.
WITH instants AS (
    SELECT DISTINCT model, greatest(day, rental_start) AS peak_at
    FROM live_rentals, range(rental_start::DATE, rental_end, INTERVAL 1 DAY) AS days(day)
), levels AS (
    SELECT i.model, peak_at::DATE AS usage_date, count(*) AS peak, peak_at
    FROM instants i JOIN live_rentals r
      ON r.model IS NOT DISTINCT FROM i.model AND rental_start <= peak_at AND peak_at < rental_end
    GROUP BY ALL
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY model, usage_date ORDER BY peak DESC, peak_at) = 1
