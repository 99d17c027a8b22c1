-- The fields that the move to nested names edits.
SELECT hit_id, clientip AS client_ip, useragent.os AS client_os,
       coalesce(nullif(geoip.city_name, ''), nullif(geoip.country_name, '')) AS client_place,
       response AS http_status, coalesce(auth, 'anonymous') AS auth, 'web' AS service_type,
       concat(verb, ' ', request, ' -> ', response) AS summary
FROM web_hits
