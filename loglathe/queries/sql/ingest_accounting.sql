-- Parsed, failed and dropped lines per family and host.
SELECT family, host, count(*) AS received, count(*) FILTER (reason IS NULL AND NOT dropped) AS parsed,
       count(reason) AS failed, count(*) FILTER (dropped) AS dropped, count(reason) / count(*) AS failure_rate
FROM {{line_outcomes}}
GROUP BY family, host
