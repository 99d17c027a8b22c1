-- The sinks that each record reaches.
SELECT record_id, unnest(sinks) AS sink, rule FROM {{ruled_records}}
