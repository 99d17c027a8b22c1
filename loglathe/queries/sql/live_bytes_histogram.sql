-- Punctual hits, their bytes and late hits per half day.
SELECT time_bucket(INTERVAL 12 HOUR, ts) AS bucket_start, count(*) FILTER (NOT late) AS hits,
       coalesce(sum(bytes) FILTER (NOT late), 0)::BIGINT AS bytes, count(*) FILTER (late) AS late_hits
FROM (SELECT *, ingested_at > ts + INTERVAL 1 HOUR AS late FROM web_hits WHERE ts IS NOT NULL)
GROUP BY ALL
