-- Each JSON server line with `p`, a map from field to text in which the dotted spelling has won.
WITH fields AS (
    SELECT file_id, line_no, field, arg_min(text, depth) AS text FROM {{server_json_leaves}} WHERE kind != 'null' GROUP BY ALL
), payloads AS (
    SELECT file_id, line_no, map_from_entries(list((field, text))) AS p FROM fields GROUP BY ALL
)
SELECT *, json_type({{strict_json}}) IS NOT DISTINCT FROM 'OBJECT' AS is_object
FROM (SELECT *, message AS json_text FROM server_json_lines) LEFT JOIN payloads USING (file_id, line_no)
