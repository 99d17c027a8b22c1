-- The application's text and JSON lines in one schema.
WITH cut AS (
    SELECT file_id, line_no, host, if(ends_with(path, '.json'), 'json', 'text') AS layout,
           regexp_replace(message, '\r$', '') AS line, {{strict_json}} AS j,
           regexp_extract(line, '(?s)^(\[)([^\]]*)\]\[([^\]]*)\]\[([^\]]*)\] (.*)', ['found', 'time', 'level', 'logger', 'text']) AS t
    FROM (SELECT *, message AS json_text FROM app_lines)
), fields AS (
    SELECT *, CASE
        WHEN layout = 'text' AND t.found = '[' THEN [t.time, t.level, t.logger, t.text]
        WHEN layout = 'json' AND json_type(j) = 'OBJECT' THEN [
            j ->> '$."@timestamp"',
            coalesce(j ->> '$."log.level"', j ->> '$.log.level'),
            coalesce(j ->> '$."log.logger"', j ->> '$.log.logger'),
            j ->> '$.message'
        ] END AS f
    FROM cut
)
SELECT file_id, line_no, layout,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.,]\d+)?(Z|[+-](0\d|1[0-7]):?[0-5]\d)?')
            THEN try_cast(replace(f[1], ',', '.') AS TIMESTAMPTZ) END AS ts,
       upper(nullif(trim(f[2], ' '), '')) AS log_level, nullif(trim(f[3], ' '), '') AS logger,
       if(f IS NULL, line, f[4]) AS message,
       CASE WHEN f IS NULL THEN 'parse_failure' WHEN ts IS NULL THEN 'date_failure' END AS failure
FROM fields
