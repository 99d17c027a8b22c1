-- Lines, redeliveries and the gaps between consecutive lines, per shipped file.
WITH lines AS (
    SELECT host, file_id, log_offset, log_offset + strlen(coalesce(message, '')) + 1 AS stop, count(*) AS copies
    FROM syslog_envelopes
    GROUP BY ALL
), gaps AS (
    SELECT *, log_offset - lag(stop, 1, 0) OVER (PARTITION BY host, file_id ORDER BY log_offset) AS gap FROM lines
)
SELECT host, file_id, count(*) AS lines, (sum(copies) - count(*))::BIGINT AS redelivered, sum(gap)::BIGINT AS missing_bytes
FROM gaps
GROUP BY ALL
