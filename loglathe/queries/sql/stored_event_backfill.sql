-- The current events, compared with the keys of newer server versions alone where they were read before the update.
SELECT file_id, line_no, coalesce(ts, e.read_at)::DATE AS event_date, ts, log_level, component, cluster_name, cluster_uuid,
       node_name, node_id, e.message, e.read_at < TIMESTAMPTZ '2015-05-16 00:00:00+00' AS reprocessed,
       [name FOR name IN [
           if(cluster_name IS DISTINCT FROM p['search.cluster.name'], 'cluster_name', NULL),
           if(cluster_uuid IS DISTINCT FROM p['search.cluster.uuid'], 'cluster_uuid', NULL),
           if(component IS DISTINCT FROM p['search.component'], 'component', NULL),
           if(log_level IS DISTINCT FROM p['log.level'], 'log_level', NULL),
           if(node_id IS DISTINCT FROM p['search.node.id'], 'node_id', NULL),
           if(node_name IS DISTINCT FROM p['search.node.name'], 'node_name', NULL)
       ] IF name IS NOT NULL AND e.read_at < TIMESTAMPTZ '2015-05-16 00:00:00+00'] AS changed
FROM {{server_json_events}} e JOIN {{server_json_payloads}} USING (file_id, line_no)
