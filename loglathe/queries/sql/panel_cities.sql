-- Hits and visitors of every city, over a relation named `hits`.
SELECT geoip.city_name AS city, count(*) AS hits, count(DISTINCT clientip) AS visitors
FROM hits
WHERE city IS NOT NULL
GROUP BY ALL
