WITH RECURSIVE held AS (
    SELECT DISTINCT id, unnest(['license', 'phone', 'email']) AS kind,
           unnest([upper(regexp_replace(license, '[^A-Za-z0-9]', '', 'g')),
                   regexp_replace(phone, '[^0-9]', '', 'g'), lower(trim(email, ' '))]) AS identifier
    FROM client_history
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM held a JOIN held b USING (kind, identifier)
    WHERE identifier <> ''
), reach(client_id, reached) AS (
    SELECT id, id FROM held
    UNION
    SELECT client_id, other FROM reach JOIN links ON one = reached
)
SELECT client_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reach
GROUP BY client_id
