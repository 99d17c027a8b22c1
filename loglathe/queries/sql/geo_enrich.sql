-- The narrowest range that holds the first word of each access line.
WITH lines AS (
    SELECT file_id, line_no, split_part(message, ' ', 1) AS clientip FROM access_lines
), octets AS (
    SELECT DISTINCT clientip, try_cast(string_split(clientip, '.') AS BIGINT[]) AS o
    FROM lines
    WHERE regexp_full_match(clientip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
), addresses AS (
    SELECT clientip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS address FROM octets WHERE list_max(o) <= 255
), located AS (
    SELECT clientip, range_id, country_name, city_name, lat, lon
    FROM addresses JOIN geo_ranges ON address BETWEEN lo AND hi
    QUALIFY row_number() OVER (PARTITION BY clientip ORDER BY hi - lo, range_id) = 1
)
SELECT * FROM lines LEFT JOIN located USING (clientip)
