-- The running size of each host's server archives, newest first.
SELECT host, file_name,
       sum(coalesce(bytes, 0)) OVER (PARTITION BY host, cluster_name ORDER BY modified DESC, file_name DESC)::BIGINT AS running_bytes,
       running_bytes > 2147483648 AS expired
FROM archive_files
WHERE starts_with(file_name, cluster_name || '-')
