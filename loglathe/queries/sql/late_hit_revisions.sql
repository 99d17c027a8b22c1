-- Each day's hits and bytes as they stood before 16 May, and what arrived for that day afterwards.
SELECT event_date, count(*) FILTER (early) AS reported_hits, count(*) FILTER (NOT early) AS added_hits,
       coalesce(sum(bytes) FILTER (early), 0)::BIGINT AS reported_bytes,
       coalesce(sum(bytes) FILTER (NOT early), 0)::BIGINT AS added_bytes
FROM (
    SELECT coalesce(ts, ingested_at)::DATE AS event_date, bytes,
           ingested_at < TIMESTAMPTZ '2015-05-16 00:00:00+00' AS early
    FROM web_hits
)
WHERE event_date < DATE '2015-05-16'
GROUP BY event_date
