-- Crashes by the class and first frame of their last cause.
WITH crashes AS (
    SELECT file_id, string_split(message, chr(10)) AS texts
    FROM {{exception_trace_merge}}
    WHERE regexp_matches(texts[1], '^Exception in thread "[^"]*" ')
), caused AS (
    SELECT *, [i FOR i IN range(1, len(texts) + 1) IF starts_with(texts[i], 'Caused by: ')] AS causes FROM crashes
), rooted AS (
    SELECT *, coalesce(causes[-1], 1) AS root FROM caused
)
SELECT trim(regexp_extract(texts[root], '^(?:Caused by: |Exception in thread "[^"]*" )([^:]*)', 1), ' ') AS root_class,
       coalesce([regexp_replace(t, '^[ \t]*at ', '') FOR t IN texts[root + 1:] IF regexp_matches(t, '^[ \t]*at ')][1], '') AS top_frame,
       count(*) AS crashes, count(DISTINCT file_id) AS files, max(len(causes))::INT AS max_depth
FROM rooted
GROUP BY ALL
