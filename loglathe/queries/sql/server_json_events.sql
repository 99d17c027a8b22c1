-- The normalised events of the main JSON server log, with collection and index fields.
WITH kept AS (
    SELECT * RENAME (message AS original), if(is_object, p['message'], message) AS text
    FROM {{server_json_payloads}}
    WHERE coalesce(p['event.dataset'], dataset) = 'search.server'
), matched AS (
    SELECT *,
           regexp_extract(
               text,
               '\[gc\]\[(\d+(?:\.\d+)?)\] overhead, spent \[(\d+(?:\.\d+)?)([^\]]*)\] collecting in the last \[(\d+(?:\.\d+)?)([^\]]*)\]',
               ['seq', 'spent', 'spent_unit', 'seen', 'seen_unit']
           ) AS o,
           regexp_extract(text, '(?s)\[gc\]\[young\]\[(\d+(?:\.\d+)?)\]\[(\d+(?:\.\d+)?)\][\s\v]*(.*)', ['one', 'two', 'rest']) AS y,
           CASE WHEN o['seq'] != '' THEN 'overhead' WHEN y['one'] != '' THEN 'young' END AS kind,
           regexp_extract(if(kind IS NULL, text, ''), '^\[([A-Za-z0-9_.-]*)(?:/([^\]\n]*))?\]', ['name', 'id']) AS i
    FROM kept
)
SELECT file_id, line_no, host, read_at, original,
       CASE WHEN regexp_full_match(p['@timestamp'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.,]\d+)?(Z|[+-](0\d|1[0-7]):?[0-5]\d)?')
            THEN try_cast(replace(p['@timestamp'], ',', '.') AS TIMESTAMPTZ) END AS ts,
       coalesce(nullif(p['level'], ''), p['log.level']) AS log_level,
       coalesce(nullif(p['component'], ''), p['search.component']) AS component,
       coalesce(nullif(p['cluster.name'], ''), p['search.cluster.name']) AS cluster_name,
       coalesce(nullif(p['cluster.uuid'], ''), p['search.cluster.uuid']) AS cluster_uuid,
       coalesce(nullif(p['node.name'], ''), p['search.node.name']) AS node_name,
       coalesce(nullif(p['node.id'], ''), p['search.node.id']) AS node_id,
       if(kind = 'young' AND is_object, y.rest, text) AS message, if(kind = 'young', y.rest, text) AS gc_message,
       p['error.stack_trace'] AS stack_trace,
       if(is_object, p['error.message'], 'Error while parsing JSON') AS error_message,
       kind, nullif(o.seq, '') AS overhead_seq,
       try_cast(o.spent AS DOUBLE) AS collection_time, nullif(o.spent_unit, '') AS collection_unit,
       try_cast(o.seen AS DOUBLE) AS observation_time, nullif(o.seen_unit, '') AS observation_unit,
       if(kind = 'young', y.one, NULL) AS young_one, if(kind = 'young', y.two, NULL) AS young_two,
       coalesce(p['search.index.name'], nullif(i.name, '')) AS index_name,
       coalesce(p['search.index.id'], nullif(i.id, '')) AS index_id
FROM matched
