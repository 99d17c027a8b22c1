import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from loglathe.sources.tables import ParquetRecords
from loglathe.streaming.runner import await_streams
from loglathe.streaming.silence import SilenceMonitor
from tests.crashes import crash_before_publishing
from tests.rows import NOON
from tests.support import collect_multiset

SCHEMA = "host string, seen_at timestamp"


def at(seconds, micros=0):
    return NOON + timedelta(seconds=seconds, microseconds=micros)


def test_alerts_fire_as_event_time_advances_and_survive_crash_between_table_commits(
    spark, tmp_path
):
    monitor = SilenceMonitor(f"{tmp_path}/out", f"{tmp_path}/state", [60])
    source = ParquetRecords(f"{tmp_path}/in", SCHEMA)

    def ingest_and_get_alerts(*rows):
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
                source.path, mode="append"
            )
        await_streams([monitor.start(source.stream(spark))])
        return collect_multiset(
            monitor.alerts(spark), "host", "last_seen", "kind", "alert_ts"
        )

    assert not ingest_and_get_alerts(
        ("quiet", at(0)),
        ("busy", at(30)),
        ("busy", at(60)),
        (None, at(999)),
        ("busy", None),
    )
    with pytest.raises(Exception, match="Crash"), crash_before_publishing("hosts"):
        ingest_and_get_alerts(("busy", at(60, 1)))
    silent_alerts = {("quiet", at(0), "silent", at(60)): 1}
    assert (
        ingest_and_get_alerts(("quiet", at(-500)), ("quiet", at(0)), ("busy", at(90)))
        == silent_alerts
    )
    assert ingest_and_get_alerts(("quiet", at(90))) == silent_alerts | {
        ("quiet", at(0), "returned", at(90)): 1
    }


def test_alerts_are_independent_of_batch_boundaries(spark, tmp_path):
    rng, timeouts = random.Random(1), (7, 40)
    rows = [
        (rng.choice("aaaaaabbc"), at(second))
        for second in sorted(rng.choices(range(400), k=150))
    ]
    monitor = SilenceMonitor(str(tmp_path), "unused", timeouts)
    expected = Counter()
    for start in range(0, len(rows), 50):
        monitor.advance(
            spark.createDataFrame(rows[start : start + 51][::-1], SCHEMA), str(start)
        )
    for host in "abc":
        for last_seen, next_seen in pairwise(
            [*sorted({seen_at for row_host, seen_at in rows if row_host == host}), None]
        ):
            for timeout in timeouts:
                if (next_seen or rows[-1][1]) - last_seen > timedelta(seconds=timeout):
                    expected[
                        timeout,
                        host,
                        last_seen,
                        "silent",
                        last_seen + timedelta(seconds=timeout),
                    ] += 1
                    expected[timeout, host, last_seen, "returned", next_seen] += bool(
                        next_seen
                    )
    assert collect_multiset(monitor.alerts(spark)) == +expected and len(+expected) > 40
