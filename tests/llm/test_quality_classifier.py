import numpy as np
from pyspark.sql.functions import expr

from loglathe.llm import queries
from loglathe.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    score_quality,
)
from loglathe.llm.quality_views import extract_features, build_view_matrices
from loglathe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, data_folder, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(doc_id):
    """Return prose for odd IDs and a single repeated phrase for even IDs."""
    return (
        generate_prose(doc_id, 40 + doc_id % 50)
        if doc_id % 2
        else f"{generate_prose(doc_id, 2)} " * (20 + doc_id % 30)
    )


def test_held_out_accuracy_of_per_view_and_combined_scores(spark):
    data_dir = data_folder("sf0.01")
    scored_df = (
        queries.compute_quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    accuracy_exprs = (
        f"avg(int(int({score_col} >= 0.5) = quality))"
        for score_col in ("score", "content_score", "metadata_score")
    )
    ((combined_accuracy, content_accuracy, metadata_accuracy, baseline_accuracy),) = (
        collect_tuples(scored_df, *accuracy_exprs, "avg(quality)")
    )
    # Most documents have no matching page, and their remaining metadata columns carry no quality signal.
    assert (
        min(combined_accuracy, content_accuracy) >= 0.95
        and metadata_accuracy >= baseline_accuracy - 0.05
    )


def test_each_view_depends_on_its_own_inputs_only(spark):
    rows = [
        (1, generate_prose(1), "web", 9),
        (2, "SOMETHING ELSE\n###", "web", 9),
        (3, generate_prose(1), "books", 90_000),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long"
    )
    pages_df = docs_df.selectExpr(
        "doc_id", "'http://a.example/' || source AS url", "'<title>' || source AS html"
    )
    feature_table = (
        extract_features(docs_df, pages_df, CoTrainingConfig.metadata)
        .orderBy("doc_id")
        .toArrow()
        .combine_chunks()
    )
    views = build_view_matrices(feature_table.to_batches()[0])
    matches_first_row = {
        view: [np.array_equal(features[0], other) for other in features[1:]]
        for view, features in views.items()
    }
    assert matches_first_row == {"content": [False, True], "metadata": [True, False]}


def test_uninformative_view_produces_no_pseudo_labels(spark):
    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(160)], LABEL_SCHEMA
    )
    noisy_df = docs_df.withColumn("source", expr("string(xxhash64(doc_id))"))
    scored_df, model = classify_quality(
        noisy_df, labels_df, settings=CoTrainingConfig(exchanges=1, growth=30)
    )
    assert model.received["content"] == 0 < model.received["metadata"]
    assert collect_multiset(scored_df, "int(kept) = doc_id % 2") == {(True,): 400}


def test_co_training_learns_from_few_labels_with_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [(doc_id, make_text(doc_id)) for doc_id in range(10, 400)] + EDGE_CASE_ROWS,
        )
    )
    docs_df = docs_df.withColumn(
        "source", expr("elt(int(pmod(doc_id, 2)) + 1, 'link farm', 'library')")
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(10, 90)] + [
        (None, 1),
        (2, None),
        (4, 0),
        (4, 1),
        (10, 0),
    ]
    pages = [
        (11, "http://a.example/x", "<p>"),
        (11, None, None),
        (None, "http://b.example", ""),
    ]
    pages = spark.createDataFrame(pages, "doc_id long, url string, html string")
    scored_df, model = classify_quality(
        docs_df,
        spark.createDataFrame(label_rows, LABEL_SCHEMA),
        pages,
        CoTrainingConfig(exchanges=2, growth=30),
    )
    assert all(60 < count <= 120 for count in model.received.values()), model.received
    assert collect_multiset(
        scored_df.filter("doc_id >= 10"), "int(kept) = doc_id % 2"
    ) == {(True,): 390}
    assert collect_multiset(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")
    assert collect_multiset(
        score_quality(docs_df, model, pages), "doc_id", "kept"
    ) == collect_multiset(scored_df, "doc_id", "kept")


def test_keeps_all_rows_without_labels_and_handles_empty_input(spark):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    config = CoTrainingConfig(metadata=(), exchanges=1)
    scored_df, _ = classify_quality(
        documents(spark, EDGE_CASE_ROWS), empty_labels_df, settings=config
    )
    assert collect_multiset(scored_df, "score", "kept") == {
        (0.5, True): len(EDGE_CASE_ROWS)
    }
    assert (
        classify_quality(documents(spark, []), empty_labels_df, settings=config)[
            0
        ].count()
        == 0
    )
