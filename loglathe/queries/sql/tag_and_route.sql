-- The tags and the route of each syslog envelope that is not tagged 'debug'.
WITH first_tags AS (
    SELECT file_id, log_offset, message,
           coalesce(tags, []) || ['monitoring', if(contains(message, 'login'), 'auth', NULL)] AS known
    FROM syslog_envelopes
    WHERE NOT list_contains(coalesce(tags, []), 'debug')
)
SELECT file_id, log_offset,
       list_sort(list_distinct(known || [if(list_has_all(known, ['auth', 'prod']) AND contains(message, 'failed'), 'alert', NULL)])) AS tags,
       CASE WHEN list_contains(tags, 'alert') THEN 'alerts' WHEN list_has_any(tags, ['auth', 'audit']) THEN 'security' ELSE 'general' END AS route
FROM first_tags
