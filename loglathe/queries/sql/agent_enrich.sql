-- The best matching rule per attribute for the agent of each well-formed access line.
WITH lines AS (
    SELECT file_id, line_no, agent FROM {{access_log_parse}} WHERE failure IS DISTINCT FROM 'parse_failure'
), labels AS (
    SELECT agent,
           first(label ORDER BY priority, rule_id) FILTER (attribute = 'os') AS os,
           first(label ORDER BY priority, rule_id) FILTER (attribute = 'device') AS device
    FROM (SELECT DISTINCT agent FROM lines) JOIN agent_rules ON try(regexp_matches(agent, pattern))
    GROUP BY agent
)
SELECT file_id, line_no, agent, coalesce(os, 'Other') AS os, coalesce(device, 'Other') AS device
FROM lines LEFT JOIN labels USING (agent)
