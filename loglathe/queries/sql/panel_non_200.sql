-- The daily top response codes other than 200, over a relation named `hits`.
SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, response)::INT AS position
FROM (SELECT ts::DATE AS day, response, count(*) AS hits FROM hits WHERE response != 200 AND ts IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5
