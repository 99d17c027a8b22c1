-- Daily event, warning, error and collection counts per host.
SELECT host, coalesce(ts, read_at)::DATE AS day, count(*) AS events,
       count(*) FILTER (upper(log_level) = 'WARN') AS warnings,
       count(*) FILTER (upper(log_level) IN ('ERROR', 'FATAL')) AS errors, count(kind) AS gc_reports
FROM {{server_json_events}}
GROUP BY ALL
