-- uses: landed_fields
WITH checks(endpoint, field, field_id) AS (
    VALUES ('catalog_8525', 'id', NULL), ('catalog_8525', 'year', 883387),
           ('catalog_8525', 'dailyrate', 883393),
           ('catalog_8527', 'id', NULL), ('catalog_8527', 'birth_date', 883529),
           ('leads_9877710', 'id', NULL), ('leads_9877710', 'created_at', NULL),
           ('leads_9877710', 'updated_at', NULL), ('leads_9877710', 'rental_start', 883843),
           ('leads_9877710', 'rental_end', 883845)
)
SELECT response_id, pos, field, endpoint, id,
       IF(field_id IS NULL, 'missing', 'not_numeric') AS problem, texts[field_id] AS raw_value
FROM landed_fields JOIN checks USING (endpoint)
WHERE IF(field_id IS NULL, (record ->> field) IS NULL,
         NOT regexp_full_match(raw_value, '-?\d+(\.\d+)?([eE][+-]?\d+)?'))
