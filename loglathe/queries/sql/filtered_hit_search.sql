-- GET requests of the saved range that neither succeeded nor came from a crawler.
SELECT hit_id, ts, clientip, request, response, useragent.device AS device
FROM web_hits
WHERE ts BETWEEN TIMESTAMPTZ '2015-05-10 19:10:56.990+00' AND TIMESTAMPTZ '2015-05-25 19:10:56.990+00'
  AND verb = 'GET' AND response IS DISTINCT FROM 200 AND device IS DISTINCT FROM 'Spider'
