-- The access lines and agents for which each rule is the best match.
WITH agents AS (
    SELECT agent, count(*) AS lines FROM {{access_log_parse}} GROUP BY agent
), winners AS (
    SELECT rule_id, lines
    FROM agents JOIN agent_rules ON try(regexp_matches(agent, pattern))
    WHERE attribute IN ('os', 'device')
    QUALIFY row_number() OVER (PARTITION BY agent, attribute ORDER BY priority, rule_id) = 1
)
SELECT rule_id, attribute, label, coalesce(sum(lines), 0)::BIGINT AS events, count(lines) AS agents
FROM agent_rules LEFT JOIN winners USING (rule_id)
GROUP BY ALL
