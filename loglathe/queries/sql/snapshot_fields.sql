-- Each snapshot with its heap use, indexing counter and status, where they have the right JSON type.
SELECT * EXCLUDE (j), json_type(j) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       if(json_type(j, '$.jvm.heap_used_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(j ->> '$.jvm.heap_used_pct' AS DOUBLE), NULL) AS heap,
       if(json_type(j, '$.indexing.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(j ->> '$.indexing.total' AS DOUBLE), NULL) AS total,
       if(json_type(j, '$.status') = 'VARCHAR', j ->> '$.status', NULL) AS status_text
FROM (SELECT *, payload AS json_text, {{strict_json}} AS j FROM metric_snapshots)
