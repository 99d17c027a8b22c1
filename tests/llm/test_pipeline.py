from collections import Counter

import pytest

import corpus_pipeline
from loglathe.llm.language_id import train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_tuples

CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id, 30 + doc_id), "kor") for doc_id in range(100, 160)
] + [(160, generate_prose(0, 30_000), None)]

# Rows that each stage is expected to filter out.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        *EDGE_CASE_ROWS[:3],
        (10, "Это совсем другой язык и другой алфавит, и слов тут хватает.", None),
    ],
    "quality_rules": [
        (11, generate_prose(11).replace(" ", "### "), "kor"),
        (12, generate_prose(12, 6), "kor"),
    ],
    "jaccard_join": [
        CLEAN_ROWS[0],
        (200, CLEAN_ROWS[1][1] + " koru", "kor"),
        (None, CLEAN_ROWS[2][1], "kor"),
    ],
    "decontamination": [
        (13, f"{generate_prose(13)} {generate_prose('item', 20)}", "kor")
    ],
}


def write_tables(spark, data_dir, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = documents(
        spark, [(1, generate_prose("item", 20))]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_filters_expected_rows_and_preserves_schema(
    spark, tmp_path, monkeypatch
):
    rows = CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    write_tables(spark, tmp_path, rows)
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = Counter(row[0] for row in rows)
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        remaining_ids -= Counter(row[0] for row in BAD_ROWS_BY_STAGE[stage_name])
        assert (
            stage_df.dtypes == input_df.dtypes
            and Counter(row[0] for row in collect_tuples(stage_df, "doc_id"))
            == remaining_ids
        )
    assert {row[0] for row in collect_tuples(packed_df, "doc_id")} == {
        row[0] for row in CLEAN_ROWS
    }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("jaccard_join", [1, 2, 3, 4, 4, None, -5]),
        ("decontamination", [row[0] for row in EDGE_CASE_ROWS]),
        ("packing", [row[0] for row in EDGE_CASE_ROWS]),
        ("quality_rules", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path, name, ids):
    write_tables(spark, tmp_path, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    assert collect_multiset(
        result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
    ) == Counter(zip(ids))


def test_unlabeled_crawl_is_filtered_by_language_only_with_pretrained_model(
    spark, tmp_path
):
    crawl_df = documents(
        spark, [(20, generate_prose(20)), *BAD_ROWS_BY_STAGE["language_id"]]
    )
    model = train_language_model(documents(spark, CLEAN_ROWS))
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, crawl_df, "", model),
        "doc_id",
        "lang",
    ) == [(20, "kor")]
    assert collect_multiset(
        corpus_pipeline.keep_known_languages(spark, crawl_df, ""), "doc_id"
    ) == {(20,): 1, (10,): 1}


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
