-- Hits and visitors per geohash of one to six characters.
WITH hits AS (SELECT * FROM web_hits)
SELECT precision, left(cell, precision) AS geohash, count(*) AS hits, count(DISTINCT clientip) AS visitors
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS precision FROM {{located_hits}})
GROUP BY ALL
