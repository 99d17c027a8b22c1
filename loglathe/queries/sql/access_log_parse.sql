-- The typed fields of each combined-format line, or its failure.
WITH combined AS (
    SELECT file_id, line_no, ts, f.clientip, nullif(f.ident, '-') AS ident, nullif(f.auth, '-') AS auth, f.verb, f.request,
           f.version AS httpversion, try_cast(f.response AS INT) AS response, try_cast(nullif(f.bytes, '-') AS BIGINT) AS bytes,
           nullif(f.referrer, '-') AS referrer, nullif(f.agent, '-') AS agent
    FROM {{access_line_fields}}
    WHERE shape = 'combined'
)
SELECT *, CASE WHEN clientip IS NULL THEN 'parse_failure' WHEN ts IS NULL THEN 'date_failure' END AS failure
FROM (SELECT file_id, line_no FROM access_lines) LEFT JOIN combined USING (file_id, line_no)
