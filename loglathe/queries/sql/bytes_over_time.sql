-- Bytes per bucket of the narrowest width that cuts the data's span into at most 100 parts.
WITH widths AS (
    SELECT unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000])::BIGINT AS width
), chosen AS (
    SELECT coalesce(min(width), 31536000) AS width_seconds
    FROM widths
    WHERE width * 100000000 >= (SELECT epoch_us(max(ts)) - epoch_us(min(ts)) FROM web_hits)
)
SELECT to_timestamp(floor(epoch(ts) / width_seconds) * width_seconds) AS bucket_start,
       width_seconds,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (SELECT ts, bytes, (SELECT width_seconds FROM chosen) AS width_seconds FROM web_hits WHERE ts IS NOT NULL)
GROUP BY ALL
