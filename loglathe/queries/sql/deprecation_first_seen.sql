-- The first of each deprecation warning per caller.
SELECT coalesce(message, '') AS message, coalesce(opaque_id, '') AS opaque_id,
       first(record_id ORDER BY ts, record_id) AS record_id, min(ts) AS ts, first(host ORDER BY ts, record_id) AS host,
       count(*) - 1 AS suppressed, max(ts) AS last_ts
FROM log_records
WHERE starts_with(logger || '.', 'org.example.deprecation.')
GROUP BY 1, 2
