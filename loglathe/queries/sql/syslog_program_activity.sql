-- The five programs with the most messages on each host.
SELECT logsource, program, count(*) AS lines,
       sum(coalesce(try_cast(regexp_extract(message, '^message repeated (\d{1,9}) times:', 1) AS BIGINT), 1))::BIGINT AS messages,
       count(DISTINCT pid) AS pids, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM {{syslog_parse}} WHERE failure IS NULL)
GROUP BY logsource, program
QUALIFY row_number() OVER (PARTITION BY logsource ORDER BY messages DESC, program) <= 5
