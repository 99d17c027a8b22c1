-- The records at or above their logger's level.
SELECT record_id, lower(log_level) AS log_level, rule, threshold FROM {{ruled_records}} WHERE passes
