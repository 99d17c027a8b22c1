-- Hits and bytes per day and response, and the loads that brought them.
SELECT ts::DATE AS day, response, count(*) AS hits, coalesce(sum(bytes), 0)::BIGINT AS bytes,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN ingested_at::DATE < '2015-05-11' THEN 1 WHEN ingested_at::DATE < '2015-05-21' THEN 2 ELSE 3 END AS load_no
    FROM web_hits
)
WHERE ts IS NOT NULL AND response IS NOT NULL
GROUP BY ALL
