-- The top five devices of the top five countries.
WITH hits AS (SELECT * FROM web_hits)
SELECT * FROM {{panel_devices}}
