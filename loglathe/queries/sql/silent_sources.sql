-- Each host's idle time, measured against the latest time in the data.
WITH sightings AS (
    SELECT host, shipped_at AS seen_at FROM syslog_envelopes
    UNION ALL SELECT host, read_at FROM server_json_lines
    UNION ALL SELECT host, polled_at FROM metric_snapshots
)
SELECT host, last_seen, (epoch_us(max(last_seen) OVER ()) - epoch_us(last_seen)) // 1000000 AS idle_seconds,
       idle_seconds > 1209600 AS silent
FROM (SELECT host, max(seen_at) AS last_seen FROM sightings GROUP BY host)
