"""Input table schemas. Declaring them avoids a schema inference job on every read."""

LINES = "file_id bigint, line_no bigint, host string, path string, message string"
STAMPED_LINES = f"{LINES}, dataset string, read_at timestamp"
SYSLOG_ENVELOPES = "file_id bigint, log_offset bigint, shipped_at timestamp, host string, message string, tags array<string>"
METRIC_SNAPSHOTS = "snapshot_id bigint, host string, dataset string, polled_at timestamp, payload string"
GEOIP = "struct<ip: string, country_name: string, city_name: string, location: struct<lat: double, lon: double>>"
USERAGENT = "struct<os: string, device: string>"
HITS = f"""hit_id bigint, ts timestamp, ingested_at timestamp, clientip string, auth string, verb string,
    request string, httpversion string, response int, bytes bigint, referrer string,
    geoip {GEOIP}, useragent {USERAGENT}, tags array<string>"""
LOG_RECORDS = """record_id bigint, ts timestamp, service string, host string, cluster_name string, node_name string,
    log_level string, logger string, marker string, message string, opaque_id string, stack_trace array<string>"""
ARCHIVE_FILES = "host string, file_name string, cluster_name string, log_stream string, modified timestamp, bytes bigint"
GEO_RANGES = "range_id bigint, lo bigint, hi bigint, country_name string, city_name string, lat double, lon double"
AGENT_RULES = (
    "rule_id bigint, attribute string, priority int, pattern string, label string"
)
STREAM_POLICY = "dataset string, kind string, enabled boolean"

TABLES = {
    "access_lines": LINES,
    "server_text_lines": LINES,
    "app_lines": LINES,
    "server_json_lines": STAMPED_LINES,
    "syslog_envelopes": SYSLOG_ENVELOPES,
    "metric_snapshots": METRIC_SNAPSHOTS,
    "web_hits": HITS,
    "log_records": LOG_RECORDS,
    "archive_files": ARCHIVE_FILES,
    "geo_ranges": GEO_RANGES,
    "agent_rules": AGENT_RULES,
    "stream_policy": STREAM_POLICY,
}
