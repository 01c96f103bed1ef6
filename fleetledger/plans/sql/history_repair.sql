SELECT * EXCLUDE (next_from) REPLACE (next_from AS valid_to, next_from IS NULL AS is_current),
       valid_to IS DISTINCT FROM next_from OR is_current <> (next_from IS NULL) AS repaired
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS next_from
      FROM lead_history)
