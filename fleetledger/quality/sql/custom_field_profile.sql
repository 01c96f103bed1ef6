-- uses: landed_records
WITH sent AS (
    SELECT *, (entry ->> 'field_id')::BIGINT AS field_id
    FROM (SELECT endpoint, run_ts, response_id, pos, unnest(entries) AS entry FROM landed_records)
), known(endpoint, names) AS (
    VALUES ('catalog_8525', MAP {883383: 'model', 883385: 'color', 883387: 'year', 883389: 'plate',
                                 883391: 'vin', 883393: 'dailyrate'}),
           ('catalog_8527', MAP {883521: 'gender', 883523: 'phone', 883525: 'email',
                                 883527: 'nationality', 883529: 'birth_date', 883531: 'license',
                                 883533: 'client_name'}),
           ('leads_9877710', MAP {884377: 'model', 884379: 'plate', 884381: 'dailyrate',
                                  884383: 'client_name', 884385: 'license',
                                  883843: 'rental_start', 883845: 'rental_end'})
)
SELECT endpoint, run_ts, field_id, names[field_id] AS column_name, count(*) AS entries,
       count(DISTINCT (response_id, pos)) AS records,
       count(*) FILTER ((entry ->> '$.values[0].value') IS NULL) AS empty_entries,
       count(*) FILTER (json_array_length(entry, '$.values') > 1) AS multi_entries
FROM sent JOIN known USING (endpoint)
WHERE field_id IS NOT NULL
GROUP BY ALL
