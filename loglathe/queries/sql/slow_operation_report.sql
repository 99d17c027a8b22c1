-- The count, total, maximum and exact percentiles of slow operations per index and type.
WITH entries AS (
    SELECT any_value(text) FILTER (field = 'type' AND kind = 'string') AS operation,
           any_value(text) FILTER (field = 'took_millis' AND kind IN ('string', 'number')) AS took_text,
           regexp_extract(any_value(text) FILTER (field = 'message' AND kind = 'string'), '^\[([A-Za-z0-9_.-]+)\]', 1) AS index_name
    FROM {{server_json_leaves}}
    WHERE dataset = 'search.slowlog'
    GROUP BY file_id, line_no
)
SELECT index_name, operation, count(*) AS operations, sum(took)::BIGINT AS total_ms, max(took) AS max_ms,
       list_sort(list(took))[(count(*) * 50 + 99) // 100] AS p50_ms, list_sort(list(took))[(count(*) * 95 + 99) // 100] AS p95_ms
FROM (SELECT *, try_cast(took_text AS BIGINT) AS took FROM entries)
WHERE index_name != '' AND operation IS NOT NULL AND regexp_full_match(took_text, '\d{1,9}')
GROUP BY index_name, operation
