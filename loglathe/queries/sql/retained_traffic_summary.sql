-- Hits and bytes per day, country and response, without crawlers and without the days past retention.
SELECT coalesce(ts, ingested_at)::DATE AS day, geoip.country_name AS country, response, count(*) AS hits,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM web_hits
WHERE useragent.device IS DISTINCT FROM 'Spider' AND coalesce(ts, ingested_at)::DATE >= DATE '2015-05-04'
GROUP BY ALL
