-- The ten cities with the most hits.
WITH hits AS (SELECT * FROM web_hits)
SELECT city, hits FROM {{panel_cities}} ORDER BY hits DESC, city LIMIT 10
