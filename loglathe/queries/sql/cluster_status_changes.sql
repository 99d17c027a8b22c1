-- The polls whose cluster status differs from that of the host's poll before.
WITH readings AS (
    SELECT host, polled_at, arg_max(status_text, snapshot_id) AS status
    FROM {{snapshot_fields}}
    WHERE dataset = 'search.cluster_stats' AND status_text IS NOT NULL
    GROUP BY ALL
)
SELECT host, polled_at, lag(status) OVER (PARTITION BY host ORDER BY polled_at) AS previous_status, status
FROM readings
QUALIFY previous_status != status
