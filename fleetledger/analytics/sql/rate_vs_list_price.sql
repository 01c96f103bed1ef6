-- uses: current_leads
WITH rates AS (
    SELECT id AS lead_id,
           replace(regexp_replace(regexp_replace(dailyrate, '[ \x{A0}]', '', 'g'), '(?i)/day$', ''),
                   ',', '.') AS text,
           (SELECT IF(count(*) = 1, min(h.dailyrate), NULL) FROM car_history h
            WHERE h.plate = nullif(l.plate, '') AND h.valid_from <= l.created_at
              AND coalesce(h.valid_to, 'infinity') > l.created_at) AS list_rate
    FROM current_leads l
)
SELECT lead_id,
       IF(regexp_full_match(text, '\d{1,12}(\.\d{1,6})?'), text, NULL)::DECIMAL(38, 6) AS quoted_rate,
       list_rate, list_rate - quoted_rate AS discount
FROM rates
