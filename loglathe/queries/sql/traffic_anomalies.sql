-- Each hour's hits against the median and median absolute deviation of that hour of the day.
WITH counted AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS hits FROM web_hits WHERE ts IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT date_trunc('day', hour_start) AS midnight FROM counted)
), filled AS (
    SELECT hour_start, coalesce(hits, 0) AS hits FROM hours LEFT JOIN counted USING (hour_start)
), centred AS (
    SELECT *, median(hits::DOUBLE) OVER (PARTITION BY hour(hour_start)) AS expected FROM filled
), scaled AS (
    SELECT *, greatest(median(abs(hits - expected)) OVER (PARTITION BY hour(hour_start)), 1) AS spread FROM centred
)
SELECT *, (hits - expected) / spread AS score, abs(score) > 5 AS anomaly FROM scaled
