-- Each envelope with its parsed fields; `original` is its message as shipped.
WITH cut AS (
    SELECT * RENAME (message AS original), regexp_extract(
        regexp_replace(message, '\r$', ''),
        '(?s)^([A-Za-z]{3}) +(\d{1,2}) (\d\d:\d\d:\d\d) ([^ ]+) ([^ :\[\]]+)(?:\[(\d{1,9})\])?: ?(.*)$',
        ['mon', 'day', 'clock', 'logsource', 'program', 'pid', 'text']
    ) AS f
    FROM syslog_envelopes
), dated AS (
    SELECT *,
           list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], f.mon) AS mon,
           year(shipped_at) - (mon > month(shipped_at))::INT AS yr,
           CASE WHEN regexp_full_match(f.clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(yr || '-' || mon || '-' || f.day || ' ' || f.clock || ' +00', '%Y-%m-%d %H:%M:%S %z') END AS ts
    FROM cut
)
SELECT file_id, log_offset, ts, nullif(f.logsource, '') AS logsource, nullif(f.program, '') AS program,
       try_cast(f.pid AS INT) AS pid, if(program IS NULL, original, f.text) AS message,
       CASE WHEN program IS NULL THEN 'parse_failure' WHEN ts IS NULL THEN 'date_failure' END AS failure,
       host, shipped_at, tags, original
FROM dated
