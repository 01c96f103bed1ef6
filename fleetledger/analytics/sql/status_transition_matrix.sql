-- uses: transitions
SELECT from_status_id, to_status_id, a.status_name AS from_name, b.status_name AS to_name,
       count(*) AS transitions, count(DISTINCT lead_id) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status_id) AS share,
       avg(dwell_seconds) AS mean_dwell, median(dwell_seconds) AS median_dwell
FROM transitions
LEFT JOIN status_dict a ON a.status_id = from_status_id
LEFT JOIN status_dict b ON b.status_id = to_status_id
GROUP BY from_status_id, to_status_id, from_name, to_name
