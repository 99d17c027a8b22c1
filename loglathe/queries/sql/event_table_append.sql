-- The hits of each event day, by load and lateness.
SELECT coalesce(ts, ingested_at)::DATE AS event_date, count(*) AS hits,
       count(*) FILTER (ingested_at < TIMESTAMPTZ '2015-05-16 00:00:00+00') AS first_load_hits,
       count(*) FILTER (ingested_at::DATE > ts::DATE) AS late_hits, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM web_hits
GROUP BY 1
