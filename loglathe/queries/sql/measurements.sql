-- Every number outside arrays in the snapshots of the enabled metric streams.
WITH RECURSIVE nodes AS (
    SELECT snapshot_id, NULL::VARCHAR AS metric, polled_at AS ts, host, dataset, {{strict_json}} AS node
    FROM (SELECT DISTINCT *, payload AS json_text FROM metric_snapshots)
    WHERE dataset IN (SELECT dataset FROM stream_policy WHERE enabled AND kind = 'metrics')
    UNION ALL
    SELECT snapshot_id, concat_ws('.', metric, names[i]), ts, host, dataset, members[i]
    FROM (
        SELECT *, json_keys(node) AS names, json_extract(node, '$.*') AS members, unnest(range(1, len(json_keys(node)) + 1)) AS i
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
    WHERE NOT list_contains(names[i + 1:], names[i])
)
SELECT * EXCLUDE (node), try_cast(node AS DOUBLE) AS value
FROM nodes
WHERE metric IS NOT NULL AND json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
