"""Compare the parsers with their SQL definitions on deliberately corrupted sample lines."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglathe.queries.catalog import all_queries
from loglathe.queries.definitions import load_sql_definition
from tests.support import assert_same_table, data_folder, run_sql

# Synthetic corruption: characters with special meaning in log formats, JSON or regular expressions.
CORRUPTION_FRAGMENTS = [
    *' \t\r\n"\\[]{}./:,-09T\x1f',
    "",
    "$1",
    "\N{LINE SEPARATOR}",
    "\N{GRINNING FACE}",
]


def damaged(text):
    """Corrupt the text deterministically, so that redelivered duplicates remain identical."""
    if text is None:
        return None
    rng = random.Random(text)
    position = rng.randrange(len(text) + 1)
    suffix = "" if rng.random() < 0.1 else text[position + rng.randrange(2) :]
    return text[:position] + rng.choice(CORRUPTION_FRAGMENTS) + suffix


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("damaged")
    table_names = (
        "access_lines",
        "syslog_envelopes",
        "server_json_lines",
        "server_text_lines",
        "app_lines",
    )
    for name, column in {
        **dict.fromkeys(table_names, "message"),
        "metric_snapshots": "payload",
    }.items():
        table = pq.read_table(f"{data_folder('sf0.01')}/{name}.parquet")
        texts = pa.array(map(damaged, table[column].to_pylist()), pa.string())
        pq.write_table(
            table.set_column(table.column_names.index(column), column, texts),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "date_parse_formats",
        "pattern_extract",
        "step_failure_handling",
        "message_phrase_search",
        "dead_letter_queue",
    ],
)
def test_query_matches_sql_definition(spark, data, name):
    assert_same_table(
        all_queries()[name](spark, data).toArrow(),
        run_sql(load_sql_definition(name), data),
    )
