-- uses: landed_records
-- Each record with maps from field id to the text, number and time that its last entry holds.
WITH entries AS (
    SELECT response_id, pos, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM landed_records
), readings AS (
    SELECT response_id, pos,
           (entry ->> 'field_id')::BIGINT AS field_id,
           entry ->> '$.values[0].value' AS text,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(text AS DECIMAL(38, 6)) END AS number,
           CASE WHEN trunc(number) BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(trunc(number)::BIGINT * 1000000) END AS moment
    FROM entries
    WHERE field_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY response_id, pos, field_id)
), maps AS (
    SELECT response_id, pos,
           map_from_entries(list((field_id, text))) AS texts,
           map_from_entries(list((field_id, number))) AS numbers,
           map_from_entries(list((field_id, moment))) AS times
    FROM readings
    GROUP BY ALL
)
SELECT * FROM landed_records LEFT JOIN maps USING (response_id, pos)
