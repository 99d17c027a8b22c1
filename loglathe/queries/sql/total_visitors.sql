-- The number of hits.
SELECT count(*) AS hits FROM web_hits
