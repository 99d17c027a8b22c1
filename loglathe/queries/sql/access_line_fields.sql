-- The fields of access lines, and in `shape` whether they are combined, common or extended.
WITH cut AS (
    SELECT *, regexp_extract(
        regexp_replace(message, '\r$', ''),
        '(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "((?:[^ "\\]|\\[^ ])+) ((?:[^ "\\]|\\[^ ])+) HTTP/([0-9.]+)" (\d{3}) (\d{1,18}|-)'
            || '( "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"( .*)?)?$',
        ['clientip', 'ident', 'auth', 'time', 'verb', 'request', 'version', 'response', 'bytes', 'tail', 'referrer', 'agent', 'extra']
    ) AS f
    FROM access_lines
)
SELECT file_id, line_no, host, message, f,
       CASE WHEN f.extra != '' THEN 'extended' WHEN f.tail != '' THEN 'combined' WHEN f.clientip != '' THEN 'common' END AS shape,
       CASE WHEN regexp_full_match(
           f.time, '\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-](0\d|1[0-7])[0-5]\d'
       ) THEN try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') END AS ts
FROM cut
