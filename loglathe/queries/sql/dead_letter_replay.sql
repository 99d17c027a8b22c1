-- Each access line as loaded at once, recovered with a looser shape, or dead.
WITH hits AS (SELECT * FROM {{access_line_fields}} WHERE shape IS NOT NULL AND ts IS NOT NULL)
SELECT file_id, line_no,
       CASE WHEN shape = 'combined' THEN 'loaded' WHEN shape IS NOT NULL THEN 'recovered' ELSE 'dead' END AS state,
       ts, f.clientip, f.request, try_cast(f.response AS INT) AS response, try_cast(nullif(f.bytes, '-') AS BIGINT) AS bytes
FROM access_lines LEFT JOIN hits USING (file_id, line_no)
