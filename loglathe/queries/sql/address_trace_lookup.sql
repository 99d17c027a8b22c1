-- Every run of digits and dots in every line, held against the ten addresses with the most failed logins.
WITH suspects AS (
    SELECT source_ip AS address, count(DISTINCT (file_id, log_offset)) AS failed_logins
    FROM {{pattern_extract}} WHERE outcome = 'failed' AND source_ip IS NOT NULL
    GROUP BY source_ip ORDER BY failed_logins DESC, address LIMIT 10
), lines AS (
    SELECT DISTINCT 'syslog' AS family, file_id, log_offset AS position, host, message FROM syslog_envelopes
    UNION ALL SELECT 'access', file_id, line_no, host, message FROM access_lines
    UNION ALL SELECT 'server_json', file_id, line_no, host, message FROM server_json_lines
    UNION ALL SELECT 'server_text', file_id, line_no, host, message FROM server_text_lines
    UNION ALL SELECT 'app', file_id, line_no, host, message FROM app_lines
), named AS (
    SELECT DISTINCT *, rtrim(unnest(regexp_extract_all(message, '[0-9.]+')), '.') AS address FROM lines
)
SELECT address, family, file_id, position, (SELECT map(list(address), list(failed_logins)) FROM suspects)[address] AS failed_logins,
       host, message
FROM named
WHERE address IN (SELECT address FROM suspects)
  AND regexp_full_match(address || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
