-- The ten cities with the most distinct clients.
WITH hits AS (SELECT * FROM web_hits)
SELECT city, visitors FROM {{panel_cities}} ORDER BY visitors DESC, city LIMIT 10
