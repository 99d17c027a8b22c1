-- The raw lines in which 'connection' is followed by the word 'lost'.
WITH lines AS (
    SELECT DISTINCT 'syslog' AS family, file_id, log_offset AS position, host, message FROM syslog_envelopes
    UNION ALL SELECT 'server_text', file_id, line_no, host, message FROM server_text_lines
    UNION ALL SELECT 'app', file_id, line_no, host, message FROM app_lines
)
SELECT family, file_id, position, host,
       len([i FOR i IN range(1, len(words)) IF lower(words[i]) = 'connection' AND lower(words[i + 1]) = 'lost'])::INT AS occurrences,
       message
FROM (SELECT *, regexp_extract_all(message, '[\p{L}\p{Nd}]+') AS words FROM lines)
WHERE occurrences > 0
