-- Pages that answered 404, with their main referrer and last success.
WITH hits AS (
    SELECT *, split_part(request, '?', 1) AS page FROM web_hits WHERE request IS NOT NULL
), referrers AS (
    SELECT page, referrer AS top_referrer FROM hits WHERE response = 404 AND referrer IS NOT NULL
    GROUP BY page, referrer
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, referrer) = 1
)
SELECT page, count(*) FILTER (response = 404) AS misses, count(DISTINCT clientip) FILTER (response = 404) AS visitors,
       top_referrer, max(ts) FILTER (response = 200) AS last_ok
FROM hits LEFT JOIN referrers USING (page)
GROUP BY page, top_referrer
HAVING misses > 0
