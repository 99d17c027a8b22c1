-- All nine panels under the saved time range, over a relation named `all_hits`.
WITH hits AS (
    SELECT * FROM all_hits
    WHERE ts BETWEEN TIMESTAMPTZ '2015-05-10 19:10:56.990+00' AND TIMESTAMPTZ '2015-05-25 19:10:56.990+00'
), cities AS {{panel_cities}}
SELECT 'traffic_by_location' AS panel, geohash AS key1, '' AS key2, hits AS value FROM {{panel_locations}}
UNION ALL SELECT 'non_200_over_time', day::VARCHAR, response::VARCHAR, hits FROM {{panel_non_200}}
UNION ALL SELECT 'traffic_by_country_device', country, device, hits FROM {{panel_devices}}
UNION ALL SELECT 'traffic_by_country_os', country, os, hits FROM {{panel_systems}}
UNION ALL (SELECT 'hits_by_city', city, '', hits FROM cities ORDER BY hits DESC, city LIMIT 10)
UNION ALL (SELECT 'unique_visits_by_city', city, '', visitors FROM cities ORDER BY visitors DESC, city LIMIT 10)
UNION ALL SELECT 'unique_visitors', '', '', count(DISTINCT geoip.ip) FROM hits
UNION ALL SELECT 'total_visitors', '', '', count(*) FROM hits
UNION ALL
SELECT 'bytes_over_time', strftime(time_bucket(INTERVAL 12 HOUR, ts), '%Y-%m-%d %H:%M:%S'), '', coalesce(sum(bytes), 0)::BIGINT
FROM hits
GROUP BY 2
