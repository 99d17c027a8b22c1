-- Each server warning or error with its host's last heap reading.
WITH readings AS (
    SELECT host, polled_at, arg_max(heap, snapshot_id) AS heap_pct
    FROM {{snapshot_fields}}
    WHERE dataset = 'search.node_stats' AND heap IS NOT NULL
    GROUP BY ALL
)
SELECT record_id, r.host, ts, polled_at, heap_pct
FROM log_records r ASOF LEFT JOIN readings ON r.host = readings.host AND ts >= polled_at
WHERE service = 'search' AND upper(log_level) IN ('WARN', 'ERROR', 'FATAL')
