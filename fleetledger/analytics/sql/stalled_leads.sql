-- uses: status_spells
WITH usual AS (
    SELECT status_id,
           list(seconds_in_status ORDER BY seconds_in_status)[(9 * count(*) + 9) // 10] AS usual_seconds
    FROM status_spells
    WHERE left_at IS NOT NULL
    GROUP BY status_id
)
SELECT lead_id, status_id, entered_at,
       (epoch_us(TIMESTAMP '2025-09-01') - epoch_us(entered_at) + 500000) // 1000000 AS waiting_seconds,
       usual_seconds
FROM status_spells JOIN usual USING (status_id)
WHERE left_at IS NULL AND status_id NOT IN (901, 902) AND waiting_seconds > usual_seconds
