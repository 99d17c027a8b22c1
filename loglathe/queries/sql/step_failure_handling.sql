-- What the five snapshot steps leave in each row.
WITH judged AS (
    SELECT *, is_object AND dataset = 'search.node_stats' AS node,
           CASE WHEN NOT is_object THEN 'decode' WHEN node AND total IS NULL THEN 'count' END AS failed_step
    FROM {{snapshot_fields}}
)
SELECT snapshot_id, if(node, heap, NULL) AS heap_pct, if(node AND heap IS NULL, 'no_heap', NULL) AS tag,
       if(node, total, NULL) AS indexed, if(failed_step IS NULL, status_text, NULL) AS status,
       failed_step IS NULL AS completed, 'step ' || failed_step || ' failed' AS error_message
FROM judged
