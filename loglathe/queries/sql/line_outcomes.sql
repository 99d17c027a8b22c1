-- Every received line of four log families, with why it failed and whether it was dropped.
SELECT 'access' AS family, file_id, line_no AS position, host, failure AS reason, message AS original, false AS dropped
FROM {{access_log_parse}} JOIN access_lines USING (file_id, line_no)
UNION ALL
SELECT 'syslog', file_id, log_offset, host, failure, original, false FROM {{syslog_events}}
UNION ALL
SELECT 'app', file_id, line_no, host, failure, app_lines.message, false FROM {{app_events}} JOIN app_lines USING (file_id, line_no)
UNION ALL
SELECT 'server_json', file_id, line_no, host,
       if(dataset = 'search.server' AND NOT is_object, 'Error while parsing JSON', NULL), message,
       coalesce(p['event.dataset'], dataset) IS DISTINCT FROM 'search.server'
FROM {{server_json_payloads}}
