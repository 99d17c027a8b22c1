-- The top devices of the top countries, over a relation named `hits`.
WITH counts AS (
    SELECT geoip.country_name AS country, useragent.device AS device, count(*) AS hits
    FROM hits
    WHERE country IS NOT NULL AND coalesce(device NOT IN ('Other', 'Spider'), true)
    GROUP BY ALL
), countries AS (
    SELECT country, sum(hits)::BIGINT AS country_hits FROM counts GROUP BY ALL ORDER BY country_hits DESC, country LIMIT 5
)
SELECT country, device, hits, country_hits
FROM counts JOIN countries USING (country)
WHERE device IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY hits DESC, device) <= 5
