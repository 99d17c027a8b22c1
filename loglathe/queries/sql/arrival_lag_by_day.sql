-- Percentiles of the whole seconds between a hit and its arrival, per day.
WITH days AS (
    SELECT ts::DATE AS day, count(*) AS events,
           list_sort(list(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1e6)::BIGINT)) AS lags
    FROM web_hits
    WHERE ts IS NOT NULL
    GROUP BY day
)
SELECT day, events, lags[(events * 50 + 99) // 100] AS p50_seconds, lags[(events * 99 + 99) // 100] AS p99_seconds,
       lags[events] AS max_seconds
FROM days
