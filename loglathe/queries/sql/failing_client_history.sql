-- Every hit of the ten clients with the most responses of 400 and above.
SELECT clientip, hit_id, ts, request, response, bytes FROM web_hits
WHERE clientip IN (
    SELECT clientip FROM web_hits WHERE response >= 400 AND clientip IS NOT NULL
    GROUP BY clientip ORDER BY count(*) DESC, clientip LIMIT 10
)
