-- The server events that name an index.
SELECT file_id, line_no, index_name, index_id FROM {{server_json_events}} WHERE index_name IS NOT NULL OR index_id IS NOT NULL
