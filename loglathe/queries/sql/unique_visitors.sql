-- The number of distinct located addresses.
SELECT count(DISTINCT geoip.ip) AS visitors FROM web_hits
