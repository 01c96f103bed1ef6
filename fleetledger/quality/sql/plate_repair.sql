-- uses: current_leads, current_cars
WITH forms AS (
    SELECT plate, upper(regexp_replace(
        translate(plate, 'АВЕКМНОРСТУХавекмнорстух', 'ABEKMHOPCTYXABEKMHOPCTYX'),
        '[^A-Za-z0-9]', '', 'g')) AS normalised
    FROM (SELECT plate FROM current_leads UNION SELECT plate FROM current_cars)
    WHERE normalised <> ''
), typed AS (
    SELECT plate, normalised, count(*) AS leads
    FROM current_leads JOIN forms USING (plate) ANTI JOIN current_cars USING (plate)
    GROUP BY ALL
), nearest AS (
    SELECT t.plate, levenshtein(t.normalised, c.normalised)::INT AS distance, c.id
    FROM typed t JOIN (FROM current_cars JOIN forms USING (plate)) c
      ON levenshtein(t.normalised, c.normalised) <= 1
    QUALIFY distance = min(distance) OVER (PARTITION BY t.plate)
)
SELECT plate, normalised, leads, distance, count(id) AS candidates,
       IF(candidates = 1, min(id), NULL) AS car_id
FROM typed LEFT JOIN nearest USING (plate)
GROUP BY plate, normalised, leads, distance
