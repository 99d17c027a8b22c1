-- The events and hosts of each enabled dataset.
WITH collected AS (
    SELECT dataset, host FROM server_json_lines WHERE ends_with(path, '_server.json')
    UNION ALL SELECT 'portal.log', host FROM app_lines WHERE ends_with(path, '.json')
    UNION ALL SELECT dataset, host FROM metric_snapshots
)
SELECT dataset, kind, kind || '-' || dataset || '-default' AS target, count(*) AS events, count(DISTINCT host) AS hosts
FROM collected JOIN stream_policy USING (dataset)
WHERE enabled
GROUP BY ALL
