-- The events of the bracketed server logs.
WITH lines AS (
    SELECT *, regexp_matches(message, '^\[\d{4}-\d\d-\d\dT') AS starts FROM server_text_lines WHERE ends_with(path, '.log')
), cut AS (
    SELECT *, regexp_extract(
        head, '(?s)^(\[)([^\]]*)\]\[([^\]]*)\]\[([^\]]*)\] (?:\[([^\]/]+)\] )?(.*)', ['found', 'time', 'level', 'logger', 'node', 'text']
    ) AS f, f['found'] IS NOT DISTINCT FROM '[' AS fits
    FROM {{multiline_events}}
)
SELECT file_id, line_no, line_count,
       CASE WHEN regexp_full_match(f.time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}')
            THEN try_cast(replace(f.time, ',', '.') AS TIMESTAMPTZ) END AS ts,
       if(fits, trim(f.level, ' '), NULL) AS log_level, if(fits, trim(f.logger, ' '), NULL) AS logger,
       nullif(f.node, '') AS node_name, if(fits, f.text, head) AS message, continuation AS stack_trace,
       CASE WHEN NOT fits THEN 'parse_failure' WHEN ts IS NULL THEN 'date_failure' END AS failure
FROM cut
