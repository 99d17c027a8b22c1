from datetime import UTC, datetime, timedelta

import pytest

from loglathe.cli import build_parser, main
from loglathe.ingest.access import HitStore
from loglathe.sinks.event_table import EventTable
from loglathe.sources import schemas
from tests.rows import NOON, access_line, lines, log_records, snapshots
from tests.support import data_folder, collect_tuples


@pytest.mark.parametrize(
    "command",
    ["", "ingest", "ingest metrics", "query", "query top_requests_approx", "panels"],
)
def test_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*command.split(), "--help"])
    assert exc_info.value.code == 0 and "usage: loglathe" in capsys.readouterr().out


def test_query_prints_results(spark, capsys):
    main(["query", "hits_by_city", "--data", data_folder("sf0.001"), "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_ingest_replay_and_panels_end_to_end(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    log_lines = [access_line(), access_line(tail=""), access_line(result="404 1")]
    (tmp_path / "logs" / "access.log").write_text("\n".join(log_lines))
    spark.createDataFrame([], schemas.GEO_RANGES).write.parquet(f"{tmp_path}/ranges")
    spark.createDataFrame([], schemas.AGENT_RULES).write.parquet(f"{tmp_path}/rules")
    job_args = f"--source {tmp_path}/logs/*.log --output {tmp_path}/web --state {tmp_path}/state --no-audit"
    job_args += f" --geo-ranges {tmp_path}/ranges --agent-rules {tmp_path}/rules"
    main(f"ingest access {job_args}".split())
    main(f"replay {job_args}".split())
    period_args = "--start 2015-05-01 --end 2015-06-01"
    main(
        f"panels --output {tmp_path}/web {period_args} --without response 404 --save {tmp_path}/panels".split()
    )
    assert ("total_visitors", "", "", 2) in collect_tuples(
        spark.read.parquet(f"{tmp_path}/panels")
    )


def test_live_view_picks_up_new_loads(spark, tmp_path):
    store = HitStore(spark, f"{tmp_path}/web")
    command = f"live non-200 --source {tmp_path}/web/hits --output {tmp_path}/view --state {tmp_path}/state"
    for load_id in ("1", "2"):
        store.load(lines(spark, [access_line(), access_line(result="404 1")]), load_id)
        main(f"{command} --save {tmp_path}/after-{load_id}".split())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/after-2"), "response", "hits"
    ) == [(404, 2)]


def test_collect_routes_events_by_policy(spark, tmp_path):
    spark.createDataFrame(
        [("search.server", "logs", True)], schemas.STREAM_POLICY
    ).write.parquet(f"{tmp_path}/policy")
    lines(spark, ["a", "b"]).write.parquet(f"{tmp_path}/lines")
    args = f"--policy {tmp_path}/policy --output {tmp_path}/out --state {tmp_path}/state --save {tmp_path}/summary"
    main(f"collect {args} --lines servers {tmp_path}/lines".split())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/summary"), "target", "events"
    ) == [("logs-search.server-default", 2)]


def test_check_validates_custom_jobs_without_running_them(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "my_jobs.py").write_text(
        "from loglathe.ingest.examples import failed_requests_job\n"
        f"def define(): return [failed_requests_job('{tmp_path}/in', '{tmp_path}/out', '{tmp_path}/state')]\n"
    )
    monkeypatch.syspath_prepend(tmp_path)
    main(["jobs", "my_jobs:define", "--check"])
    assert (
        capsys.readouterr().out.startswith("failed-requests: struct<")
        and not (tmp_path / "out").exists()
    )


def test_archive_writes_gzip_files(spark, tmp_path):
    log_records(spark, [{"message": "kept"}]).write.parquet(f"{tmp_path}/records")
    main(
        f"archive --records {tmp_path}/records --output {tmp_path}/archives --load-id 1".split()
    )
    assert len(list(tmp_path.rglob("*.gz"))) == 2


def test_policy_tails_log_file_and_compact_merges_output(spark, tmp_path, capsys):
    # Synthetic log lines, stored under a directory named after their host.
    log_file = tmp_path / "hosts/node-1/var/log/a_server.json"
    table_path = f"{tmp_path}/out/logs-search.server-default"
    log_file.parent.mkdir(parents=True)
    policy = [("search.server", "logs", True, f"{tmp_path}/hosts/**/*_server.json")]
    spark.createDataFrame(
        policy, f"{schemas.STREAM_POLICY}, glob string"
    ).write.parquet(f"{tmp_path}/policy")
    args = (
        f"--policy {tmp_path}/policy --output {tmp_path}/out --state {tmp_path}/state"
    )
    for line_count in (1, 2):
        log_file.write_text(
            '{"@timestamp": "2015-05-01T10:00:00Z", "message": "again"}\n' * line_count
        )
        main(f"policy {args} --rotating --host-pattern /hosts/([^/]+)/".split())
    main(f"compact --table {table_path} --save {tmp_path}/report".split())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/report"), "files_before", "files_after"
    ) == [(2, 1)]
    assert sorted(
        collect_tuples(EventTable(spark, table_path).read(), "host", "line_no")
    ) == [("node-1", 1), ("node-1", 2)]
    main(f"replaced --table {table_path} --grace-seconds 0".split())
    assert capsys.readouterr().out.count("event_date=2015-05-01") == 2


def test_trace_finds_ip_address_and_review_reports_unmatched_lines(
    spark, tmp_path, capsys
):
    # Synthetic log lines.
    (tmp_path / "a.log").write_text("login failed from 10.0.0.7\nsomething new\n")
    source_args = f"--source {tmp_path}/*.log --load-id 1"
    main(f"index {source_args} --output {tmp_path}/index".split())
    main(f"trace 10.0.0.7 --output {tmp_path}/index".split())
    assert (
        "login failed" in (stdout := capsys.readouterr().out)
        and "of 2 stored lines" in stdout
    )
    spark.createDataFrame(
        [(1, r"login \w+")], "rule_id long, pattern string"
    ).write.parquet(f"{tmp_path}/rules")
    main(
        f"review {source_args} --rules {tmp_path}/rules --output {tmp_path}/review --save {tmp_path}/new".split()
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/new"), "message") == [
        ("something new",)
    ]


def test_silence_alerts_on_inactive_hosts(spark, tmp_path):
    polls = [{"host": "gone"}, {"host": "here", "polled_at": NOON + timedelta(hours=2)}]
    snapshots(spark, polls).write.parquet(f"{tmp_path}/polls")
    args = f"--source {tmp_path}/polls --output {tmp_path}/out --state {tmp_path}/state --save {tmp_path}/alerts"
    main(f"silence {args} --time-field polled_at --timeouts 3600 86400".split())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/alerts"), "timeout_seconds", "host"
    ) == [(3600, "gone")]


def test_expired_and_removed_events_remain_in_history(spark, tmp_path, capsys):
    table = EventTable(spark, f"{tmp_path}/table")
    table.append(
        spark.range(1, 4).selectExpr("id", "make_date(2015, 5, int(id)) AS event_date"),
        "1",
    )
    table_args = f"--table {tmp_path}/table"
    as_of = datetime.now(UTC).isoformat()
    main(f"expire {table_args} --before 2015-05-02".split())
    main(f"remove {table_args} --where id=3".split())
    main(f"history {table_args}".split())
    assert capsys.readouterr().out.count("remove|") == 2 and collect_tuples(
        table.read(), "id"
    ) == [(2,)]
    main(f"history {table_args} --at {as_of} --save {tmp_path}/earlier".split())
    assert spark.read.parquet(f"{tmp_path}/earlier").count() == 3
