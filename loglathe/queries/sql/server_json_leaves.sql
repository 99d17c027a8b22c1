-- Every leaf of every JSON server line that is an object; of duplicate keys only the last.
WITH RECURSIVE nodes AS (
    SELECT file_id, line_no, dataset, NULL::VARCHAR AS field, 0 AS depth, {{strict_json}} AS value
    FROM (SELECT *, message AS json_text FROM server_json_lines)
    UNION ALL
    SELECT file_id, line_no, dataset, concat_ws('.', field, names[i]), depth + 1, members[i]
    FROM (
        SELECT * EXCLUDE (value), json_keys(value) AS names, json_extract(value, '$.*') AS members,
               unnest(range(1, len(json_keys(value)) + 1)) AS i
        FROM nodes
        WHERE json_type(value) = 'OBJECT'
    )
    WHERE NOT list_contains(names[i + 1:], names[i])
)
SELECT file_id, line_no, dataset, field, depth,
       CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       if(kind = 'array', coalesce(array_to_string(json_extract_string(value, '$[*]'), chr(10)), ''), json_extract_string(value, '$')) AS text
FROM nodes
WHERE depth > 0 AND json_type(value) IS DISTINCT FROM 'OBJECT'
