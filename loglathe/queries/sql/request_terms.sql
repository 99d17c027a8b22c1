-- Hits, visitors and bytes per request.
SELECT request, count(*) AS hits, count(DISTINCT clientip) AS visitors, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM web_hits
WHERE request IS NOT NULL
GROUP BY ALL
