-- An expression: the column `time_text` as an ISO 8601 time, or null.
CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.,]\d+)?(Z|[+-](0\d|1[0-7]):?[0-5]\d)?')
     THEN try_cast(replace(time_text, ',', '.') AS TIMESTAMPTZ) END
