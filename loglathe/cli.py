"""The command line: `python -m loglathe <command>`."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import MISSING, Field, fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loglathe.ingest.access import AccessLogIngest, HitStore
from loglathe.ingest.addresses import AddressStore
from loglathe.ingest.archiving import LogArchives
from loglathe.ingest.families import FamilyIngest, FamilyStore
from loglathe.ingest.job import IngestJob, run_jobs
from loglathe.ingest.logs import (
    AppLogIngest,
    MultilineIngest,
    ServerJsonIngest,
    ServerTextIngest,
    SyslogFileIngest,
    SyslogIngest,
)
from loglathe.ingest.metrics import MetricIngest
from loglathe.ingest.policy_files import FileCollection
from loglathe.ingest.review import MessageReview
from loglathe.ingest.rotating import collection_status, follow_jobs
from loglathe.ingest.schemaless import SchemalessIngest
from loglathe.ingest.text_files import TextFileShipping
from loglathe.operators.filters import Match, TimeRange
from loglathe.operators.inactivity import INACTIVITY_TIMEOUT
from loglathe.queries.catalog import all_queries
from loglathe.reports.panels import dashboard
from loglathe.session import build_session
from loglathe.sinks.compaction import TARGET_BYTES, Compaction
from loglathe.sinks.event_table import EventTable
from loglathe.sinks.history import commit_at, read_at, recent_commits
from loglathe.sinks.removal import expire_days, remove_events
from loglathe.sources.log_files import LogFiles
from loglathe.sources.rotation import IDLE_SECONDS
from loglathe.sources.schemas import METRIC_SNAPSHOTS, STAMPED_LINES
from loglathe.sources.tables import ParquetRecords
from loglathe.streaming.collection import Collection, prepare_lines, prepare_snapshots
from loglathe.streaming.live import (
    bytes_view,
    node_health_view,
    non_200_view,
    source_status_view,
    unique_visitors_view,
)
from loglathe.streaming.runner import await_streams
from loglathe.streaming.silence import SilenceMonitor

INGEST_JOBS: dict[str, type[IngestJob]] = {
    "access": AccessLogIngest,
    "syslog": SyslogIngest,
    "syslog-files": SyslogFileIngest,
    "family": FamilyIngest,
    "json": SchemalessIngest,
    "server-json": ServerJsonIngest,
    "server-text": ServerTextIngest,
    "app": AppLogIngest,
    "multiline": MultilineIngest,
    "metrics": MetricIngest,
    "text": TextFileShipping,
}
LIVE_VIEWS = {
    view.name: view
    for view in (
        non_200_view(),
        bytes_view(),
        unique_visitors_view(),
        node_health_view(),
        source_status_view(),
    )
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new log files into tables."""
    job = _build_job(INGEST_JOBS[args.kind], args)
    if args.rotating:
        follow_jobs(spark, [job], **_get_streaming_kwargs(args))
    else:
        job.run(spark, args.every, args.merge_at)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the files of an `ingest --rotating` that are waiting, unreadable, or gone with lines uncollected."""
    _output_result(
        collection_status(spark, args.state).filter(
            "state NOT IN ('collected', 'gone')"
        ),
        args,
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the dead letters of an access log ingest that fit a looser line shape."""
    _build_job(AccessLogIngest, args).replay(spark)


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the dead letters of `ingest family` with the mended shape of each family."""
    FamilyStore(spark, args.output).replay()


def policy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse and store the raw log files of every dataset that a policy with globs enables."""
    collection = FileCollection(
        args.output, args.state, args.namespace, host_pattern=args.host_pattern
    )
    if args.rotating:
        collection.follow(
            spark.read.parquet(args.policy), **_get_streaming_kwargs(args)
        )
    else:
        collection.run(spark.read.parquet(args.policy), args.every, args.merge_at)


def jobs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check jobs of your own, then run them side by side."""
    defined = pkgutil.resolve_name(args.definitions)()
    for job in defined:
        print(f"{job.name}: {job.check(spark).simpleString()}")
    if not args.check:
        run_jobs(spark, defined, args.every)


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live view up to date with the Parquet files that have landed, and show it."""
    view = LIVE_VIEWS[args.view]
    await_streams(
        [
            view.start(
                ParquetRecords(args.source).stream(spark),
                args.output,
                args.state,
                args.every,
            )
        ]
    )
    _output_result(view.read(spark, args.output), args)


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the lines and snapshots of every dataset that a policy enables, each in its own table."""
    streams = {
        name: prepare_lines(ParquetRecords(path, STAMPED_LINES).stream(spark))
        for name, path in args.lines
    }
    for name, path in args.snapshots:
        streams[name] = prepare_snapshots(
            ParquetRecords(path, METRIC_SNAPSHOTS).stream(spark)
        )
    collection = Collection(args.output, args.state, args.namespace)
    collection.run(spark.read.parquet(args.policy), streams, args.every)
    _output_result(collection.summary(spark), args)


def panels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the traffic dashboard from the hits that an access log ingest has stored."""
    filters = [Match(*pair) for pair in args.only] + [
        Match(*pair, negate=True) for pair in args.without
    ]
    _output_result(
        dashboard(
            HitStore(spark, args.output).hits.read(),
            TimeRange(args.start, args.end),
            filters,
        ),
        args,
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of log records to rolled archives, and list the archives past retention."""
    archives = LogArchives(spark, args.output)
    archives.run(spark.read.parquet(args.records), args.load_id)
    _output_result(archives.expiry_lists.read([args.load_id]), args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small loads of a table into few files per day, while other jobs go on using it."""
    _output_result(
        Compaction.begin(EventTable(spark, args.table), args.target_bytes).commit(),
        args,
    )


def replaced(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a table that a compaction or backfill has replaced, and that no reader needs any more."""
    for path in EventTable(spark, args.table).replaced_paths(args.grace_seconds):
        print(path)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a table's latest commits, or the events that it held at an earlier moment."""
    table = EventTable(spark, args.table)
    _output_result(
        (
            read_at(table, commit_at(table, args.at))
            if args.at
            else recent_commits(table, args.rows)
        ),
        args,
    )


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the days past retention out of a table. `replaced` then lists their folders."""
    print(f"{expire_days(EventTable(spark, args.table), args.before)} parts expired")


def remove(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the events that meet a condition out of a table. `replaced` then lists the folders that still hold them."""
    print(
        f"{remove_events(EventTable(spark, args.table), expr(args.where))} parts rewritten"
    )


def silence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise an alert when a host in a stream of Parquet records falls silent, and another when it returns."""
    watch = SilenceMonitor(args.output, args.state, args.timeouts)
    sightings = (
        ParquetRecords(args.source)
        .stream(spark)
        .withColumnRenamed(args.time_field, "seen_at")
    )
    await_streams([watch.start(sightings, args.every)])
    _output_result(watch.alerts(spark), args)


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store log files so that their lines can be searched by address."""
    AddressStore(spark, args.output).add(
        LogFiles(args.source).read(spark), args.load_id
    )


def trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the lines that name some addresses, in what `index` has stored."""
    found = AddressStore(spark, args.output).search(args.addresses)
    _output_result(found.rows, args)
    print(
        f"read {found.rows_read} of {found.rows_stored} stored lines ({found.share_read:.1%})"
    )


def review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hold log files against a table of known patterns, and show the lines that none explains."""
    tables = MessageReview(spark, args.output)
    tables.scan(
        LogFiles(args.source).read(spark), spark.read.parquet(args.rules), args.load_id
    )
    _output_result(tables.unexplained.read([args.load_id]), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("loglathe", description="Log analytics on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, **_get_help_kwargs(command))
        options.set_defaults(command=command)
        return options

    families = add(ingest).add_subparsers(dest="kind", required=True)
    for family, job_type in INGEST_JOBS.items():
        options = families.add_parser(family, **_get_help_kwargs(job_type))
        _add_job_options(options, job_type)
        _add_mode_options(options)

    options = add(status)
    _add_required_options(options, "--state")
    _add_result_options(options)

    _add_job_options(add(replay), AccessLogIngest)
    _add_required_options(add(recover), "--output")

    options = add(policy)
    _add_required_options(options, "--policy", "--output", "--state")
    options.add_argument("--namespace", default="default")
    options.add_argument(
        "--host-pattern",
        default=LogFiles.host_pattern,
        help="its group finds the host in a path",
    )
    _add_mode_options(options)

    options = add(jobs)
    options.add_argument(
        "definitions", help="a function that returns the jobs, as module:function"
    )
    options.add_argument(
        "--check", action="store_true", help="only check the definitions"
    )
    _add_trigger_option(options)

    options = add(live)
    options.add_argument("view", choices=LIVE_VIEWS)
    _add_required_options(options, "--source", "--output", "--state")
    _add_trigger_option(options)
    _add_result_options(options)

    options = add(collect)
    _add_required_options(options, "--policy", "--output", "--state")
    options.add_argument("--namespace", default="default")
    for name in ("--lines", "--snapshots"):
        options.add_argument(
            name,
            nargs=2,
            action="append",
            default=[],
            metavar=("STREAM", "PARQUET_FOLDER"),
        )
    _add_trigger_option(options)
    _add_result_options(options)

    options = add(panels)
    options.add_argument(
        "--output", required=True, help="the output folder of the ingest"
    )
    for end in ("--start", "--end"):
        options.add_argument(
            end,
            required=True,
            type=_instant,
            help="ISO 8601; UTC unless it names a zone",
        )
    for name in ("--only", "--without"):
        options.add_argument(
            name, nargs=2, action="append", default=[], metavar=("FIELD", "VALUE")
        )
    _add_result_options(options)

    options = add(archive)
    _add_required_options(options, "--records", "--output", "--load-id")
    _add_result_options(options)

    options = add(compact)
    _add_required_options(options, "--table")
    options.add_argument("--target-bytes", type=int, default=TARGET_BYTES)
    _add_result_options(options)

    options = add(replaced)
    _add_required_options(options, "--table")
    options.add_argument(
        "--grace-seconds",
        type=float,
        default=3600,
        help="how long the longest query runs",
    )

    options = add(history)
    _add_required_options(options, "--table")
    options.add_argument(
        "--at", type=_instant, help="ISO 8601; UTC unless it names a zone"
    )
    _add_result_options(options)

    options = add(expire)
    _add_required_options(options, "--table")
    options.add_argument(
        "--before", required=True, type=date.fromisoformat, help="the first day to keep"
    )

    options = add(remove)
    _add_required_options(options, "--table")
    options.add_argument("--where", required=True, help="a condition in Spark SQL")

    options = add(silence)
    _add_required_options(options, "--source", "--output", "--state")
    options.add_argument("--time-field", default="seen_at")
    options.add_argument(
        "--timeouts",
        type=int,
        nargs="+",
        default=[INACTIVITY_TIMEOUT],
        metavar="SECONDS",
    )
    _add_trigger_option(options)
    _add_result_options(options)

    _add_required_options(add(index), "--source", "--output", "--load-id")

    options = add(trace)
    options.add_argument("addresses", nargs="+")
    _add_required_options(options, "--output")
    _add_result_options(options)

    options = add(review)
    _add_required_options(options, "--source", "--rules", "--output", "--load-id")
    _add_result_options(options)

    names = add(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in all_queries().items():
        options = names.add_parser(name, **_get_help_kwargs(function))
        options.add_argument("--data", required=True, help="the folder of tables")
        _add_result_options(options)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    args.command(
        SparkSession.getActiveSession() or build_session(master=args.master), args
    )


def _get_help_kwargs(documented: object) -> dict[str, str]:
    text = inspect.getdoc(documented)
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def _get_cli_fields(job_type: type[IngestJob]) -> list[Field]:
    """What can be set of a job on the command line. Steps are Python objects."""
    return [setting for setting in fields(job_type) if setting.name != "steps"]


def _add_job_options(
    options: argparse.ArgumentParser, job_type: type[IngestJob]
) -> None:
    for setting in _get_cli_fields(job_type):
        action = argparse.BooleanOptionalAction if setting.type is bool else "store"
        flag = f"--{setting.name.replace('_', '-')}"
        options.add_argument(
            flag,
            action=action,
            required=setting.default is MISSING,
            default=setting.default,
        )


def _build_job(job_type: type[IngestJob], args: argparse.Namespace) -> IngestJob:
    return job_type(
        **{
            setting.name: getattr(args, setting.name)
            for setting in _get_cli_fields(job_type)
        }
    )


def _add_required_options(options: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        options.add_argument(name, required=True)


def _add_mode_options(options: argparse.ArgumentParser) -> None:
    _add_trigger_option(options)
    options.add_argument(
        "--rotating",
        action="store_true",
        help="follow raw log files that grow and are renamed",
    )
    options.add_argument(
        "--idle-seconds",
        type=float,
        default=IDLE_SECONDS,
        help="when a file's last event ends",
    )
    options.add_argument(
        "--skip-lost",
        action="store_true",
        help="finish a stopped run without its missing files",
    )
    options.add_argument(
        "--archive-folders",
        help="a regular expression for subfolders that files rotate into",
    )
    options.add_argument(
        "--merge-at", type=int, help="compact a day once it has this many parts"
    )


def _get_streaming_kwargs(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in (
            "every",
            "idle_seconds",
            "skip_lost",
            "archive_folders",
            "merge_at",
        )
    }


def _add_trigger_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every", help='keep watching at this interval, such as "10 seconds"'
    )


def _add_result_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    options.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
