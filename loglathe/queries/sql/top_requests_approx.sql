-- The requests that make up at least 0.5% of all.
SELECT request, count(*) AS hits
FROM web_hits
WHERE request IS NOT NULL
GROUP BY request
HAVING hits * 200 >= (SELECT count(request) FROM web_hits)
