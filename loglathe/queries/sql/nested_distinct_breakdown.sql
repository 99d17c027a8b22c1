-- The top five countries, cities and systems by distinct visitors, each within the level above.
WITH hits AS (
    SELECT geoip.country_name AS country, geoip.city_name AS city, useragent.os AS os, clientip FROM web_hits
), countries AS (
    SELECT country, count(DISTINCT clientip) AS country_visitors FROM hits WHERE country IS NOT NULL
    GROUP BY country ORDER BY country_visitors DESC, country LIMIT 5
), cities AS (
    SELECT country, city, count(DISTINCT clientip) AS city_visitors FROM hits WHERE city IS NOT NULL
    GROUP BY country, city
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY city_visitors DESC, city) <= 5
), systems AS (
    SELECT country, city, os, count(DISTINCT clientip) AS visitors FROM hits WHERE os IS NOT NULL
    GROUP BY country, city, os
    QUALIFY row_number() OVER (PARTITION BY country, city ORDER BY visitors DESC, os) <= 5
)
SELECT country, city, os, country_visitors, city_visitors, visitors
FROM countries JOIN cities USING (country) JOIN systems USING (country, city)
