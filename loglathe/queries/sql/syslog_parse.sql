-- The typed fields of each syslog line, or its failure.
SELECT file_id, log_offset, ts, logsource, program, pid, message, failure FROM {{syslog_events}}
