-- The five indexes with the most warnings and errors in each cluster.
SELECT cluster_name, index_name, count(*) AS events, count(*) FILTER (problem) AS problems,
       count(DISTINCT node_name) FILTER (problem) AS nodes, max(ts) FILTER (problem) AS last_problem
FROM (SELECT *, upper(log_level) IN ('WARN', 'ERROR', 'FATAL') AS problem FROM {{server_json_events}})
WHERE cluster_name IS NOT NULL AND index_name != 'gc'
GROUP BY cluster_name, index_name
HAVING problems > 0
QUALIFY row_number() OVER (PARTITION BY cluster_name ORDER BY problems DESC, index_name) <= 5
