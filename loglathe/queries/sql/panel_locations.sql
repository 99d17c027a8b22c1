-- The map panel over a relation named `hits`.
SELECT left(cell, 2) AS geohash, count(*) AS hits FROM {{located_hits}} GROUP BY ALL
