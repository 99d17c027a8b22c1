-- The stack traces of the error streams.
WITH lines AS (
    SELECT *, starts_with(message, 'Exception in thread') AS starts FROM server_text_lines WHERE ends_with(path, '.err')
)
SELECT file_id, line_no, line_count, NOT starts_with(head, 'Exception in thread') AS headless,
       concat_ws(chr(10), head, continuation) AS message
FROM {{multiline_events}}
