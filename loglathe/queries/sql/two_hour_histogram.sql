-- Hits, bytes and visitors per two hours.
SELECT time_bucket(INTERVAL 2 HOUR, ts) AS bucket_start, count(*) AS hits,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT clientip) AS visitors
FROM web_hits
WHERE ts IS NOT NULL
GROUP BY ALL
