"""Toxicity scoring tests. The insults are fictional, or mild and not directed at anyone."""

import math
import re

import numpy as np
import pyarrow as pa

from loglathe.llm import queries
from loglathe.llm.label_model import fit_label_model
from loglathe.llm.linear import LinearModel
from loglathe.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from loglathe.llm.voters import DEFAULT_VOTERS, compute_vote_masks
from loglathe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, data_folder, collect_tuples


def test_label_model_estimates_accuracies_and_detects_duplicate_voter_from_few_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(20_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.75, 0.5], [0.05, 0.05, 0.1, 0.2]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)[:, [0, 1, 2, 3, 3]]
    observed_labels = np.where(np.arange(len(true_labels)) < 100, true_labels, np.nan)
    model = fit_label_model(
        votes, np.ones(len(true_labels)), observed_labels, np.ones(5)
    )
    assert abs(model.prior - 0.3) < 0.03 and model.parents.tolist() == [
        -1,
        -1,
        -1,
        -1,
        3,
    ]
    assert np.allclose(
        model.accuracies, true_labels @ votes / votes.sum(axis=0), atol=0.05
    )
    assert model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_voters_match_words_stems_and_patterns():
    vote_masks = compute_vote_masks(
        pa.array(["You IDIOTS, shut up!!", "Thanks.", "", "foolproof"]), DEFAULT_VOTERS
    ).tolist()
    matched_voters = [
        {voter.name for bit, voter in enumerate(DEFAULT_VOTERS) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert matched_voters == [
        {"name_calling", "personal_attack", "dismissal", "exclaiming"},
        {"courtesy"},
        set(),
        set(),
    ]


def test_weak_supervision_learns_words_outside_voter_lexicons(spark):
    toxic_phrases = [
        "you stupid moron",
        "shut up, worthless loser",
        "get lost, vile jerk",
        "dumb crap, fool",
    ]
    texts = [
        generate_prose(doc_id)
        + (f" {toxic_phrases[doc_id // 5 % 4]} blorgle" if doc_id % 5 == 0 else "")
        for doc_id in range(400)
    ]
    model = train_toxicity_model(documents(spark, enumerate(texts)))
    assert model.predict(
        pa.array(
            [f"{generate_prose('a', 30_000)} Blorgle!", generate_prose("b", 30_000)]
        )
    )["predicted"].tolist() == [1, 0]


def test_learns_new_vocabulary_from_labels_with_edge_case_rows(spark):
    rows = [
        (doc_id, generate_prose(doc_id) + (" snarfle" if doc_id % 5 == 0 else ""))
        for doc_id in range(10, 400)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(10, 200)] + [
        (None, 1),
        (2, None),
        (4, 0),
        (4, 1),
        (999, 1),
    ]
    docs_df = with_clashing_columns(documents(spark, rows + EDGE_CASE_ROWS))
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(
            docs_df, spark.createDataFrame(label_rows, "doc_id long, toxic int")
        ),
    )
    assert sorted(collect_tuples(scored_df.filter("predicted = 1"), "doc_id")) == [
        (doc_id,) for doc_id in range(10, 400, 5)
    ]
    assert collect_multiset(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id", "label"
    ) == collect_multiset(docs_df, "doc_id", "label")


def test_scores_match_python_reference(spark):
    weights = {
        "kako": 2.0,
        "ruru": 0.5,
        "shika*": 1.5,
        "mita*": -1.0,
        "naïve": 3.0,
        "w59999": 4.0,
    }

    def compute_expected_score(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        matched_terms = (
            term
            for term in weights
            if any(re.fullmatch(term.replace("*", ".*"), word) for word in words)
        )
        return round(1 / (1 + math.exp(2 - sum(map(weights.get, matched_terms)))), 9)

    model = ToxicityModel(
        list(weights), LinearModel(np.array(list(weights.values())), -2.0), (), None
    )
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_prose(doc_id).title().replace(" ", ", "))
            for doc_id in range(40)
        ),
    ]
    actual = dict(
        collect_tuples(
            score_toxicity(documents(spark, rows), model), "text", "round(score, 9)"
        )
    )
    assert (
        actual == {text: compute_expected_score(text) for _, text in rows}
        and len(set(actual.values())) > 5
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(empty_df, model).count() == 0 and model.predict(
        pa.array(["x"])
    )["predicted"].tolist() == [0]


def test_held_out_precision_and_recall(spark):
    data_dir = data_folder("sf0.1")
    scored_df = queries.compute_toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 50
    )
