-- The server events that report a garbage collection.
SELECT file_id, line_no, kind, overhead_seq, collection_time, collection_unit, observation_time, observation_unit,
       young_one, young_two, gc_message AS message
FROM {{server_json_events}}
WHERE kind IS NOT NULL
