-- The events of a relation named `lines`, whose column `starts` marks the lines that open one.
WITH numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS event FROM lines
), gathered AS (
    SELECT file_id, min(line_no) AS line_no, list(regexp_replace(message, '\r$', '') ORDER BY line_no) AS texts
    FROM numbered
    GROUP BY file_id, event
)
SELECT file_id, line_no, len(texts)::INT AS line_count, texts[1] AS head,
       if(len(texts) > 1, array_to_string(texts[2:], chr(10)), NULL) AS continuation
FROM gathered
