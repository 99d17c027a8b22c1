-- Time spent collecting against time observed, per host and day.
WITH units(unit, millis) AS (
    VALUES ('nanos', 1e-6), ('micros', 1e-3), ('ms', 1e0), ('s', 1e3), ('m', 6e4), ('h', 3.6e6), ('d', 8.64e7)
), reports AS (
    SELECT host, ts::DATE AS day, collection_time * c.millis AS collecting, observation_time * o.millis AS observed
    FROM {{server_json_events}} JOIN units c ON c.unit = collection_unit JOIN units o ON o.unit = observation_unit
    WHERE ts IS NOT NULL AND observation_time > 0
)
SELECT host, day, count(*) AS reports, sum(collecting) AS collecting_ms, sum(observed) AS observed_ms,
       sum(collecting) / sum(observed) AS overhead, max(collecting / observed) AS worst_overhead
FROM reports
GROUP BY host, day
