WITH phrases (label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
),
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, label,
           unnest([place - 1 FOR place IN range(1, len(words) + 1)
                   IF words[place:place + len(phrase) - 1] = phrase]) AS place
    FROM worded JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
