-- uses: status_spells
WITH journeys AS (
    SELECT string_agg(coalesce(status_id::TEXT, 'null'), '>' ORDER BY spell_no) AS path,
           count(*)::INT AS spells,
           count(DISTINCT coalesce(status_id::TEXT, 'null')) < count(*) AS has_loop,
           (epoch_us(max(entered_at)) - epoch_us(min(entered_at))) / 1000000 AS seconds
    FROM status_spells
    GROUP BY lead_id
)
SELECT path, spells, has_loop, count(*) AS leads, avg(seconds) AS mean_seconds
FROM journeys
GROUP BY ALL
