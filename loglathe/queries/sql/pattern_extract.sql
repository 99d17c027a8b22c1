-- The captures of the first of four patterns that occurs in each syslog message.
WITH tried AS (
    SELECT file_id, log_offset,
           regexp_extract(message, 'login ([A-Za-z]+) for unknown user ([^ ]+) from ([^ ]+) port (\d+)', ['o', 's', 'ip', 'port']) AS a,
           regexp_extract(message, 'login ([A-Za-z]+) for ([^ ]+) from ([^ ]+) port (\d+)', ['o', 's', 'ip', 'port']) AS b,
           regexp_extract(message, 'job ([^ ]+) finished in (\d+(?:\.\d+)?) s', ['s', 'seconds']) AS c,
           regexp_extract(message, 'login ([A-Za-z]+)', 1) AS d
    FROM syslog_envelopes
)
SELECT file_id, log_offset,
       CASE WHEN a.o != '' THEN 1 WHEN b.o != '' THEN 2 WHEN c.s != '' THEN 3 WHEN d != '' THEN 4 END AS pattern_no,
       [a.o, b.o, NULL, d][pattern_no] AS outcome,
       [a.s, b.s, c.s][pattern_no] AS subject,
       [a.ip, b.ip][pattern_no] AS source_ip,
       try_cast([a.port, b.port][pattern_no] AS INT) AS port,
       try_cast(if(pattern_no = 3, c.seconds, NULL) AS DOUBLE) AS seconds
FROM tried
