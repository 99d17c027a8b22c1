-- The top five operating systems of the top five countries.
WITH hits AS (SELECT * FROM web_hits)
SELECT * FROM {{panel_systems}}
