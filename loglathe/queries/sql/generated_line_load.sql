-- Ten copies of every application line.
SELECT file_id, line_no, unnest(range(10)) AS sequence, message FROM app_lines
