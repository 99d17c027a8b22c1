-- Each log record with its most specific logger rule, and whether it reaches that rule's level.
WITH rules(service, prefix, level, sinks) AS (
    VALUES ('search', 'org.example.action', 'info', ['console', 'server_json', 'server_text']),
           ('search', 'org.example.deprecation', 'deprecation', ['deprecation']),
           ('search', 'index.search.slowlog', 'trace', ['index_search_slowlog']),
           ('search', 'index.indexing.slowlog.index', 'trace', ['index_indexing_slowlog']),
           ('portal', 'plugins', 'info', ['portal_text']),
           ('portal', 'search', 'warn', ['portal_text'])
), ruled AS (
    SELECT r.*, coalesce(prefix, 'root') AS rule, coalesce(level, 'info') AS threshold,
           coalesce(sinks, CASE r.service WHEN 'search' THEN ['console', 'server_json', 'server_text']
                                          WHEN 'portal' THEN ['console', 'portal_text', 'portal_json'] END) AS sinks,
           ['trace', 'debug', 'info', 'deprecation', 'warn', 'error', 'fatal'] AS levels
    FROM log_records r LEFT JOIN rules ON r.service = rules.service AND starts_with(logger || '.', prefix || '.')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY length(prefix) DESC) = 1
)
SELECT *, list_position(levels, lower(log_level)) >= list_position(levels, threshold) AS passes FROM ruled
