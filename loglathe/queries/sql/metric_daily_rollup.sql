-- Daily figures per host, dataset and metric.
SELECT host, dataset, metric, ts::DATE AS day, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value, last(value ORDER BY ts, snapshot_id) AS last_value
FROM {{measurements}}
GROUP BY ALL
