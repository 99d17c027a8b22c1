-- Each record in the text layout of its service.
WITH parts AS (
    SELECT *, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS clock, strftime(ts, '%g') AS millis,
           upper(log_level) AS level, string_split(coalesce(logger, ''), '.') AS pieces
    FROM log_records
), shortened AS (
    SELECT *, array_to_string([left(piece, 1) FOR piece IN pieces[:len(pieces) - 1]] || [pieces[-1]], '.') AS short,
           rpad(level, greatest(length(level), 5)::INT, ' ') AS padded
    FROM parts
)
SELECT record_id, array_to_string([
    if(service = 'portal',
       concat('[', clock, '.', millis, '+00:00][', padded, '][', logger, '] ', message),
       concat('[', clock, ',', millis, '][', padded, '][', rpad(short, greatest(length(short), 25)::INT, ' '), '] [',
              node_name, ']', marker, ' ', message))
] || coalesce(stack_trace, []), chr(10)) AS line
FROM shortened
