-- Hits per two-character geohash.
WITH hits AS (SELECT * FROM web_hits)
SELECT * FROM {{panel_locations}}
