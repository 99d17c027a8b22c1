-- The indexing rate between successive polls of a host.
WITH readings AS (
    SELECT host, polled_at, arg_max(total, snapshot_id) AS counter
    FROM {{snapshot_fields}}
    WHERE dataset = 'search.node_stats' AND total IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(counter) OVER w AS previous, (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w)) / 1e6 AS seconds
    FROM readings
    WINDOW w AS (PARTITION BY host ORDER BY polled_at)
)
SELECT host, polled_at, seconds, counter < previous AS restarted, if(restarted, counter, counter - previous) AS increase,
       increase / seconds AS per_second
FROM steps
WHERE previous IS NOT NULL
