-- Arrivals per dataset beside the policy.
WITH arrivals AS (
    SELECT coalesce(dataset, '(none)') AS dataset, host, read_at AS seen_at FROM server_json_lines
    UNION ALL SELECT dataset, host, polled_at FROM metric_snapshots
)
SELECT dataset, CASE enabled WHEN true THEN 'enabled' WHEN false THEN 'disabled' ELSE 'unknown' END AS state,
       count(host) AS received, count(host) FILTER (enabled) AS kept, count(DISTINCT host) AS hosts, max(seen_at) AS last_seen
FROM arrivals FULL JOIN stream_policy USING (dataset)
GROUP BY ALL
