"""Toxicity scoring with weak supervision.

Labelling functions (voters) based on lexicons and patterns vote on every document. A generative label model
estimates their accuracies and correlations from the votes, and assigns each document a probability of being toxic.
A linear classifier over words and stems (cues) is trained on those soft labels, so it generalizes to words that
no voter covers.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    log,
    struct,
    when,
    xxhash64,
)

from loglathe.llm.corpus import (
    Store,
    get_consistent_labels,
    bounded_sample,
    whole_text,
    with_struct_fields,
    working_tables,
)
from loglathe.llm.label_model import LabelModel, fit_label_model
from loglathe.llm.linear import LinearModel, fit_sparse, sigmoid
from loglathe.llm.voters import (
    DEFAULT_VOTERS,
    STEM_MARK,
    Lexicon,
    Voter,
    compute_vote_masks,
    count_cues,
    find_cues,
)
from loglathe.llm.words import sizes_to_offsets, shingle_sets
from loglathe.llm.workers import map_batches, map_partitions, map_texts

# The label model is fitted on one count per vote combination, so capping the voters bounds its input size.
MAX_VOTERS = 20

# A mined cue must occur almost exclusively in toxic texts. Evidence is a log-likelihood ratio against the base rate.
_MINED_PRECISION = 0.9
_LIKELY_EVIDENCE = 8.0
_STRONG_EVIDENCE = 14.0
_FEATURE_EVIDENCE = 4.0
_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A `classifier` over binary `cues` features, with the `voters` and `label_model` used to train it."""

    cues: list[str]
    classifier: LinearModel
    voters: Sequence[Voter]
    label_model: LabelModel

    def predict(self, texts: pa.Array) -> dict:
        doc_indices, cue_indices = find_cues(texts, self.cues)
        scores = sigmoid(
            np.bincount(doc_indices, self.classifier.weights[cue_indices], len(texts))
            + self.classifier.bias
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Train a model on the `text` of `docs` and optional `labels` with `doc_id` and `toxic` (0 or 1) columns.

    Labels add five mined lexicons to `voters` and anchor the label model: a known label is used as the posterior.
    Votes are computed and counted over all documents. Lexicon mining and classifier training each use at most
    `max_examples` documents per class, and every word and stem significantly associated with toxicity in that sample.

    Null labels, conflicting labels and labels for unknown documents are ignored. Exact and near duplicates count
    once when weighting words. A model trained without any toxic documents predicts every document as non-toxic.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    with working_tables(spark) as store:
        known_labels = spark.range(0).selectExpr("id AS doc_id", "0 AS label")
        if labels is not None:
            known_labels = store(get_consistent_labels(labels, "toxic"))
            seed_labels = bounded_sample(
                known_labels.withColumn("id_hash", xxhash64("doc_id")),
                max_examples,
                "id_hash",
                "label",
            )
            examples = texts.join(broadcast(seed_labels), "doc_id").selectExpr(
                "text", "double(label) AS target"
            )
            voters = [
                *voters,
                *_build_mined_lexicons(
                    _rank_toxic_cues(store(_deduplicate_by_minhash(examples)))
                ),
            ]
        if len(voters) > MAX_VOTERS:
            raise ValueError(
                f"{len(voters)} voters, mined ones included, are more than {MAX_VOTERS}; merge some"
            )
        votes = map_texts(
            spark,
            col("text"),
            lambda batch: {"votes": compute_vote_masks(batch, voters)},
            "votes long",
        )
        doc_votes = store(
            hashed_texts.select("doc_id", "text_hash", votes.votes.alias("votes")).join(
                known_labels, "doc_id", "left"
            )
        )
        label_model, posteriors = _fit_vote_posteriors(doc_votes, voters)
        soft_labels = (
            doc_votes.join(broadcast(posteriors), "votes")
            .groupBy("text_hash")
            .agg(coalesce(avg("label"), F.max("posterior")).alias("target"))
            .withColumn("side", col("target") >= 0.5)
        )
        sampled_labels = bounded_sample(soft_labels, max_examples, "text_hash", "side")
        cues, classifier = _fit_classifier(
            hashed_texts.join(broadcast(sampled_labels), "text_hash"), store
        )
    return ToxicityModel(cues, classifier, tuple(voters), label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5), using only the untruncated `text`.

    Cue weights are not normalized by text length. Null or empty texts score the same as any text without cues.
    All rows are kept, including duplicates. Existing `score` and `predicted` columns are overwritten, and empty
    input produces empty output.
    """
    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession,
            whole_text(),
            model.predict,
            "score double, predicted int",
        ),
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one `text` and `target` per MinHash value and class.

    Without deduplication, every rare word in a heavily duplicated toxic text would look toxic.
    """

    def compute_minhashes(texts: pa.Array) -> dict:
        return {
            "family": [
                shingles[0] if len(shingles) else 0
                for shingles in shingle_sets(texts, 5)
            ]
        }

    minhash = map_texts(
        examples.sparkSession, col("text"), compute_minhashes, "family long"
    ).family
    keyed = examples.select(
        minhash.alias("family"), struct("text", "target").alias("example")
    )
    deduplicated = keyed.groupBy("family", col("example.target") >= 0.5).agg(
        F.min("example").alias("example")
    )
    return deduplicated.select("example.*")


def _rank_toxic_cues(examples: DataFrame) -> list[Row]:
    """Return cues associated with toxic examples, with their `precision` and `evidence`, by descending evidence."""
    base_rate = (
        examples.agg((F.sum("target") + 0.5) / (count("*") + 1)).first()[0] or 0.5
    )

    def count_partition_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            counts
            for batch in batches
            for counts in count_cues(batch["text"], batch["target"].to_numpy())
        )

    def compute_kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    precision = col("precision")
    significant_cues = (
        map_partitions(
            examples, count_partition_cues, "cue string, texts long, toxic double"
        )
        .groupBy("cue")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("toxic") / F.sum("texts")).alias("precision"),
        )
        .withColumn(
            "evidence",
            col("texts")
            * (
                compute_kl_term(precision, base_rate)
                + compute_kl_term(1 - precision, 1 - base_rate)
            ),
        )
        .filter(
            (precision > (1 + base_rate) / 2) & (col("evidence") >= _FEATURE_EVIDENCE)
        )
    )
    return sorted(
        significant_cues.collect(), key=lambda row: (-round(row.evidence, 6), row.cue)
    )


def _build_mined_lexicons(cues: list[Row]) -> list[Lexicon]:
    """Build word and stem lexicons for two confidence tiers, plus one requiring two word hits across both tiers."""
    precise_cues = [
        row
        for row in cues
        if row.precision >= _MINED_PRECISION and row.evidence >= _LIKELY_EVIDENCE
    ]
    terms_by_lexicon = {
        name: []
        for name in ("sure_words", "sure_stems", "likely_words", "likely_stems")
    }
    for row in precise_cues:
        tier = "sure" if row.evidence >= _STRONG_EVIDENCE else "likely"
        terms_by_lexicon[
            f"{tier}_{'stems' if row.cue.endswith(STEM_MARK) else 'words'}"
        ].append(row.cue)
    multi_hit_lexicon = Lexicon(
        "mined_several_words",
        terms_by_lexicon["sure_words"] + terms_by_lexicon["likely_words"],
        min_hits=2,
    )
    return [
        *(Lexicon(f"mined_{name}", terms) for name, terms in terms_by_lexicon.items()),
        multi_hit_lexicon,
    ]


def _fit_vote_posteriors(
    doc_votes: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the `posterior` for each observed combination of `votes`."""

    def unpack_votes(masks: np.ndarray) -> np.ndarray:
        return (masks[:, None] >> np.arange(len(voters))) & 1

    vote_counts = (
        doc_votes.groupBy("votes", col("label").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    vote_masks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.sort_by("votes").columns
    )
    model = fit_label_model(
        unpack_votes(vote_masks),
        counts,
        known_labels,
        np.array([voter.leaning for voter in voters]),
    )
    combinations = np.unique(vote_masks)
    posteriors = pa.table(
        {
            "votes": combinations,
            "posterior": model.posterior(unpack_votes(combinations)),
        }
    )
    return model, doc_votes.sparkSession.createDataFrame(posteriors)


def _fit_classifier(examples: DataFrame, store: Store) -> tuple[list[str], LinearModel]:
    examples = store(_deduplicate_by_minhash(examples))
    ranked_cues = _rank_toxic_cues(examples)
    cues = [row.cue for row in ranked_cues]
    if not cues:
        return [], LinearModel(np.zeros(0), -math.log(2 + examples.count()))

    def extract_cue_features(batch: pa.RecordBatch) -> dict:
        doc_indices, cue_indices = find_cues(batch["text"], cues)
        offsets = sizes_to_offsets(
            np.bincount(doc_indices, minlength=len(batch))
        ).astype(np.int32)
        return {
            "target": batch["target"],
            "cues": pa.ListArray.from_arrays(offsets, cue_indices.astype(np.int32)),
        }

    features = (
        map_batches(examples, extract_cue_features, "target double, cues array<int>")
        .toArrow()
        .combine_chunks()
    )
    row_indices = pc.list_parent_indices(features["cues"]).to_numpy()
    cue_indices = pc.list_flatten(features["cues"]).to_numpy()
    split_points = sizes_to_offsets(np.bincount(cue_indices, minlength=len(cues)))[1:-1]
    rows_by_cue = np.split(
        row_indices[np.argsort(cue_indices, kind="stable")], split_points
    )
    # Penalize weak cues more: in a large vocabulary they are mostly spurious and would overfit to label noise.
    penalty_factors = (
        np.maximum(
            1, _STRONG_EVIDENCE / np.array([row.evidence for row in ranked_cues])
        )
        ** 2
    )
    model = fit_sparse(
        rows_by_cue, features["target"].to_numpy(), _PENALTY * penalty_factors
    )
    nonzero_indices = np.flatnonzero(model.weights)
    return [cues[index] for index in nonzero_indices], LinearModel(
        model.weights[nonzero_indices], model.bias
    )
