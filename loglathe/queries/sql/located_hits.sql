-- The rows of `hits` that have a valid point, with its six-character geohash.
WITH cells AS (
    SELECT clientip,
           least(floor((geoip.location.lon + 180) / 360 * 32768), 32767)::BIGINT AS x,
           least(floor((geoip.location.lat + 90) / 180 * 32768), 32767)::BIGINT AS y
    FROM hits
    WHERE geoip.location.lat BETWEEN -90 AND 90 AND geoip.location.lon BETWEEN -180 AND 180
), codes AS (
    SELECT clientip, list_sum([(((x >> i) & 1) * 2 + ((y >> i) & 1)) << (2 * i) FOR i IN range(15)])::BIGINT AS code
    FROM cells
)
SELECT clientip,
       array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[((code >> (25 - 5 * i)) & 31) + 1] FOR i IN range(6)], '') AS cell
FROM codes
