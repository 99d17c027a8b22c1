-- The recency of each deprecation and slow log archive.
SELECT host, file_name, log_stream,
       row_number() OVER (PARTITION BY host, cluster_name, log_stream ORDER BY modified DESC, file_name DESC)::INT AS recency,
       recency > 4 AS expired
FROM archive_files
WHERE log_stream IN ('deprecation', 'index_search_slowlog', 'index_indexing_slowlog')
