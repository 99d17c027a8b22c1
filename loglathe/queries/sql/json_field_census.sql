-- The lines per dataset, field and JSON type.
SELECT *, count(*) FILTER (json_type != 'null') OVER (PARTITION BY dataset, field) > 1 AS conflict
FROM (
    SELECT coalesce(dataset, '(none)') AS dataset, field, kind AS json_type, count(DISTINCT (file_id, line_no)) AS lines
    FROM {{server_json_leaves}}
    GROUP BY ALL
)
