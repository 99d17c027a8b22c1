-- The archived records per host, sink and day.
WITH archived AS (
    SELECT * FROM (SELECT *, unnest(sinks) AS sink FROM {{ruled_records}} WHERE passes)
    WHERE sink != 'console'
    QUALIFY sink != 'deprecation'
         OR row_number() OVER (PARTITION BY sink, host, coalesce(message, ''), coalesce(opaque_id, '') ORDER BY ts, record_id) = 1
)
SELECT host, sink, ts::DATE AS day, count(*) AS records,
       date_trunc('millisecond', min(ts)) AS first_ts, date_trunc('millisecond', max(ts)) AS last_ts
FROM archived
GROUP BY ALL
