-- Each host's daily records taken one by one, opening a new archive once the current one is over the limit.
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT host, ts::DATE AS day, record_id, strlen(line) + 1 AS size,
           row_number() OVER (PARTITION BY host, ts::DATE ORDER BY ts, record_id) AS place
    FROM log_records JOIN {{format_pattern_text}} USING (record_id)
), filled AS (
    SELECT unnest([268435456, 1024])::BIGINT AS max_bytes, *, 1 AS archive_no, size AS held FROM sized WHERE place = 1
    UNION ALL
    SELECT max_bytes, s.*, archive_no + (held > max_bytes)::INT, if(held > max_bytes, 0, held) + s.size
    FROM filled f JOIN sized s ON s.host = f.host AND s.day = f.day AND s.place = f.place + 1
)
SELECT max_bytes, host, day, archive_no, count(*) AS records, sum(size)::BIGINT AS bytes,
       arg_min(record_id, place) AS first_record_id, arg_max(record_id, place) AS last_record_id
FROM filled
GROUP BY ALL
