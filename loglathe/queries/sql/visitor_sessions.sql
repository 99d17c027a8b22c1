-- Each client's runs of hits without a pause of over 30 minutes.
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY clientip ORDER BY ts, hit_id)) > 1800000000, true) AS starts
    FROM web_hits
    WHERE ts IS NOT NULL AND clientip IS NOT NULL
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY clientip ORDER BY ts, hit_id) AS visit FROM marked
)
SELECT clientip, min(ts) AS started, max(ts) AS ended, count(*) AS hits, coalesce(sum(bytes), 0)::BIGINT AS bytes,
       first(request ORDER BY ts, hit_id) AS entry_request, last(request ORDER BY ts, hit_id) AS exit_request
FROM numbered
GROUP BY clientip, visit
