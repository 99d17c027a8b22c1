-- Places 21 to 30 among the cities by hits.
WITH hits AS (SELECT * FROM web_hits)
SELECT row_number() OVER (ORDER BY hits DESC, city) AS position, city, hits
FROM {{panel_cities}}
QUALIFY position BETWEEN 21 AND 30
