import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from loglathe.llm import line_dedup, queries
from loglathe.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
    preview_removed_lines,
)
from loglathe.queries.definitions import load_sql_definition
from loglathe.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    collect_multiset,
    data_folder,
    get_executed_plan,
    run_sql,
    collect_tuples,
)


def reference_line_dedup(rows, min_documents, keep_first, min_chars):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    corpus = sorted(
        {(doc_id, text or "") for doc_id, text in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    doc_frequency = Counter(
        key for _, text in corpus for key in set(map(normalize, text.split("\n")))
    )
    seen, retained_by_doc = set(), {}
    for document in corpus:
        retained_by_doc[document] = []
        for line in document[1].split("\n"):
            is_boilerplate = (
                len(normalize(line)) >= min_chars
                and doc_frequency[normalize(line)] >= min_documents
            )
            if not is_boilerplate or (keep_first and normalize(line) not in seen):
                retained_by_doc[document].append(line)
            seen.add(normalize(line))
    expected = Counter()
    for doc_id, text in rows:
        retained_lines = retained_by_doc[doc_id, text or ""]
        n_lines = (text or "").count("\n") + 1
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            n_lines - len(retained_lines),
        ] += 1
    return expected


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    sql = load_sql_definition("boilerplate_removal", queries.SQL_FOLDER)
    assert_same_table(
        queries.boilerplate_removal(spark, data_dir).toArrow(), run_sql(sql, data_dir)
    )


@pytest.mark.parametrize(
    "settings", [(10, False, 1), (2, True, 1), (3, True, 5), (4, False, 0)]
)
def test_dedup_matches_reference_on_edge_cases_and_repetitive_texts(spark, settings):
    rng = random.Random(1)
    line_pool = [
        "Menu",
        " menu\r",
        "\vMENU\f",
        "Été",
        "été",
        "\xa0menu",
        "",
        " \t",
        *(f"line {n}" for n in range(400)),
    ]
    weights = [1 / rank for rank in range(1, len(line_pool) + 1)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, weights, k=doc_id % 23 + 1)))
        for doc_id in range(10, 600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[rows[30]] * 12,
        (None, "Menu\nline 9"),
        (700, "menu\nmine\n" * 40_000),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("n_lines", lit(0))
    result = drop_repeated_lines(docs, *settings).where("text_hash = 'mine'")
    assert collect_multiset(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(rows, *settings)


def test_bitmaps_are_run_length_encoded_and_apply_only_to_unchanged_text(spark):
    docs = documents(spark, [(1, "a\nb\nad\nad\nc"), (2, "ad"), (3, None)])
    bitmaps = build_keep_bitmaps(docs, min_documents=2)
    assert dict(collect_tuples(bitmaps, "doc_id", "keep_runs")) == {
        1: ((0, 2), (4, 1)),
        2: (),
        3: ((0, 1),),
    }
    result = apply_keep_bitmaps(documents(spark, [(1, "ad"), (2, "ad")]), bitmaps)
    assert collect_multiset(result, "doc_id", "text", "n_dropped") == {
        (1, "ad", None): 1,
        (2, "", 1): 1,
    }


def test_skewed_line_is_spread_across_range_partitions_in_one_shuffle(
    spark, monkeypatch
):
    docs = documents(
        spark,
        [
            (doc_id, f"All rights reserved\n{generate_prose(doc_id, 5)}")
            for doc_id in range(8000)
        ],
    )
    captured = []
    original_dropped = line_dedup._dropped

    def spy_dropped(*args):
        captured.extend(
            [
                get_executed_plan(original_dropped(*args)),
                collect_multiset(original_dropped(*args), "spark_partition_id()"),
            ]
        )
        return original_dropped(*args)

    monkeypatch.setattr(line_dedup, "_dropped", spy_dropped)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cleaned = drop_repeated_lines(docs, keep_first=True)
    plan, rows_per_partition = captured
    assert collect_multiset(cleaned, "doc_id = 0", "n_dropped") == {
        (True, 0): 1,
        (False, 1): 7999,
    }
    assert max(rows_per_partition.values()) < 3000
    assert (
        plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    )
    assert not any(
        node in plan + get_executed_plan(cleaned)
        for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "keep_first, expected",
    [
        (False, [("ad", 3, 5, 12, 11), ("été", 2, 2, 10, 11)]),
        (True, [("ad", 3, 4, 10, 11), ("été", 1, 1, 5, None)]),
    ],
)
def test_removed_lines_are_reported_once_per_document(spark, keep_first, expected):
    rows = [
        (11, "ad\nown\n AD\r\nété\nmine\nad"),
        (12, "ad"),
        (12, "ad"),
        (None, "Ad\nété"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    bitmaps = build_keep_bitmaps(docs, min_documents=2, keep_first=keep_first)
    assert sorted(collect_tuples(preview_removed_lines(docs, bitmaps))) == expected
    assert preview_removed_lines(documents(spark, []), bitmaps).count() == 0


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
