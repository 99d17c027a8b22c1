import re
from functools import reduce

import numpy as np
import pytest

from loglathe.llm import queries
from loglathe.llm.language_id import identify_language, train_language_model
from loglathe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, data_folder, collect_tuples

TRAINING_ROWS = [
    (i, generate_prose(i, 5 + 3 * i, lang), lang)
    for lang in SYLLABLES
    for i in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "nul"), (2, "123", "num"), (3, "no language", None)]
    return train_language_model(
        with_clashing_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    predictions = queries.predict_document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    outcomes = collect_multiset(
        predictions.filter("held_out"),
        "lang = lang_pred AND NOT rejected AND score BETWEEN 0 AND 1",
    )
    assert outcomes[True,] >= 0.99 * outcomes.total() > 200


def test_trains_multiple_centroids_per_language_independent_of_partitioning(
    spark, model
):
    assert set(model.languages) == set(SYLLABLES) and len(model.languages) >= 4
    assert (
        train_language_model(documents(spark, TRAINING_ROWS).repartition(3)).centroids
        == model.centroids
    ).all()


def test_rejects_unknown_languages_and_does_not_truncate_long_texts(spark, model):
    texts = [
        generate_prose("a", 3),
        generate_prose("b", 50) + " " + generate_prose("c", 50_000, "vel"),
        "Это совсем другой язык и алфавит. " * 9,
    ]
    predictions = identify_language(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    short_pred, long_pred, unknown_pred = collect_tuples(
        predictions, "lang_pred", "rejected"
    )
    assert (short_pred, long_pred) == (("kor", False), ("vel", False))
    assert unknown_pred[0] in SYLLABLES and unknown_pred[1]


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (9, "12 + 3")]))
    predictions = identify_language(docs, model)
    assert (
        collect_multiset(predictions, "doc_id", "`a.b`")
        == collect_multiset(docs, "doc_id", "`a.b`")
        and predictions.columns.count("score") == 1
    )
    undetermined = collect_tuples(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score", "rejected"
    )
    assert sorted(undetermined) == [(doc_id, 0, True) for doc_id in (1, 2, 3, 9)]


def test_empty_tables(spark, model):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, model).count() == 0
    assert collect_tuples(
        identify_language(documents(spark, [(1, "x")]), train_language_model(empty_df)),
        "lang_pred",
    ) == [("und",)]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert collect_multiset(
        identify_language(docs, train_language_model(docs)), "lang_pred"
    ) == {("aa",): 2}


def test_predictions_match_nearest_centroid_reference(spark, model):
    def predict_nearest_centroid(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        counts = np.zeros(len(model.idf))
        for ngram in (
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        ):
            ngram_hash = reduce(
                lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
            )
            counts[ngram_hash * len(counts) >> 32] += 1
        vector = np.sqrt(counts) * model.idf
        similarities = [
            centroid @ vector / np.linalg.norm(vector) for centroid in model.centroids
        ]
        return model.languages[np.argmax(similarities)], pytest.approx(
            max(similarities), abs=1e-4
        )

    texts = [
        f"{generate_prose(-size, size, 'kor')}, 42 {generate_prose(size, 20 - size, 'vel').upper()}!"
        for size in range(21)
    ]
    predictions = identify_language(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert collect_tuples(predictions, "lang_pred", "score") == list(
        map(predict_nearest_centroid, texts)
    )
