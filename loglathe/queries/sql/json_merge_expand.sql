-- Every field of each line's event: the collector's stamps, overlaid by the payload.
WITH events AS (
    SELECT file_id, line_no, map_concat(
        MAP {'event.dataset': dataset, 'host.name': host},
        if(is_object, p, MAP {'message': message, 'error.message': 'Error while parsing JSON'})
    ) AS fields
    FROM {{server_json_payloads}}
)
SELECT *
FROM (SELECT file_id, line_no, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value FROM events)
WHERE value IS NOT NULL
