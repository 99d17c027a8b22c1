-- The time of each JSON object line, by the first of three formats that fits.
WITH tried AS (
    SELECT file_id, line_no, p['@timestamp'] AS raw_time,
           CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.,]\d{1,6})?(Z|[+-](0\d|1[0-7]):?[0-5]\d)?')
                THEN try_cast(replace(raw_time, ',', '.') AS TIMESTAMPTZ) END AS iso,
           CASE WHEN regexp_full_match(raw_time, '\d{1,13}') THEN make_timestamptz(raw_time::BIGINT * 1000) END AS unix,
           CASE WHEN regexp_full_match(raw_time, '\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4}')
                THEN try_strptime(raw_time, '%d/%b/%Y:%H:%M:%S %z') END AS http
    FROM {{server_json_payloads}}
    WHERE is_object
)
SELECT file_id, line_no, raw_time,
       CASE WHEN iso IS NOT NULL THEN 'iso8601' WHEN unix IS NOT NULL THEN 'unix_ms' WHEN http IS NOT NULL THEN 'http' END AS time_format,
       coalesce(iso, unix, http) AS ts
FROM tried
