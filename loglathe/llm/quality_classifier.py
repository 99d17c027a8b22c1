"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and another uses its page metadata. Both start from a small labelled set. In
each round, both score all unlabelled documents, and each passes its high-confidence predictions to the other as
pseudo-labels. A view may only pseudo-label a class while its confident predictions for that class are accurate on
a holdout set. The holdout set is then also used to calibrate the two views and fit their ensemble weights.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, xxhash64

from loglathe.llm.corpus import get_consistent_labels, bounded_sample, working_tables
from loglathe.llm.linear import LinearModel, fit_dense, sigmoid
from loglathe.llm.quality_views import VIEWS, extract_features, build_view_matrices
from loglathe.llm.workers import map_batches, map_partitions
from loglathe.plans.lineage import materialize

_FEATURE_COLUMNS = ("content", "tags", "page_sizes")
_SCORES_SCHEMA = "doc_id long, content_score double, metadata_score double, score double, kept boolean"
_CALIBRATION_FOLDS = 4
_VIEW_PENALTY = 3.0
_MIN_VALIDATION_ROWS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training inputs and hyperparameters.

    `metadata` lists the columns used by the metadata view, where present. At most `max_labelled` labelled rows are
    used, with a quarter held out for calibration. `exchanges` is the number of co-training rounds. In each round, a
    view pseudo-labels up to `growth` more documents per class from those it predicts with a probability of at least
    `confidence`, provided the precision of such predictions on the holdout set is also at least `confidence`.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 10_000
    exchanges: int = 3
    growth: int = 500
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """A classifier and a calibration model per view, plus an ensemble model over the calibrated log odds.

    `received` holds the number of pseudo-labels each view was trained on in the final round.
    """

    metadata: Sequence[str]
    views: Mapping[str, LinearModel]
    calibrations: Mapping[str, LinearModel]
    combination: LinearModel
    received: Mapping[str, int]

    def predict(self, batch: pa.RecordBatch) -> dict:
        log_odds = _compute_calibrated_log_odds(self.views, self.calibrations, batch)
        score = sigmoid(self.combination.margins(log_odds)).round(6)
        view_scores = {
            f"{view}_score": sigmoid(column).round(6)
            for view, column in zip(VIEWS, log_odds.T)
        }
        return {
            "doc_id": batch["doc_id"],
            **view_scores,
            "score": score,
            "kept": score >= 0.5,
        }


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> tuple[DataFrame, QualityModel]:
    """Train on `docs` and score them, reading their texts once. Returns the scores and the model.

    `labels` has `doc_id` and `quality` (0 or 1), and `pages` has `doc_id`, `url` and `html`. The scores have one
    row per input row: `doc_id`, `content_score`, `metadata_score`, the combined `score` (0 to 1, higher is better)
    and `kept`, which is true if the score is at least 0.5.

    Texts are not truncated, and null text is treated as empty. Null metadata and missing pages are encoded as
    distinct values. If a document has multiple pages, the one whose URL sorts first is used. Null and conflicting
    labels are ignored, and training rows are deduplicated. Without labels, every score is 0.5 and every document
    is kept. Other columns are ignored, and empty input produces no scores.
    """
    with working_tables(docs.sparkSession) as store:
        features = extract_features(docs, pages, settings.metadata).join(
            get_consistent_labels(labels, "quality"), "doc_id", "left"
        )
        examples = store(
            features.withColumn(
                "example", xxhash64("text_hash", "tags", "page_sizes", "label")
            )
        )
        model = _co_train(examples, settings)
        return (
            materialize(
                map_batches(
                    examples.select("doc_id", *_FEATURE_COLUMNS),
                    model.predict,
                    _SCORES_SCHEMA,
                )
            ),
            model,
        )


def score_quality(
    docs: DataFrame, model: QualityModel, pages: DataFrame | None = None
) -> DataFrame:
    """Score new documents with a trained model. See `classify_quality` for the output columns."""
    return map_batches(
        extract_features(docs, pages, model.metadata), model.predict, _SCORES_SCHEMA
    )


def _co_train(examples: DataFrame, settings: CoTrainingConfig) -> QualityModel:
    labelled = _collect_record_batch(
        bounded_sample(
            examples.filter("label IS NOT NULL"), settings.max_labelled, "example"
        )
    )
    # Split by text hash so duplicate texts cannot leak from the training set into the calibration set.
    is_holdout = labelled["text_hash"].to_numpy() % _CALIBRATION_FOLDS == 0
    train, holdout = labelled.filter(~is_holdout), labelled.filter(is_holdout)
    if min(len(pc.unique(split["label"])) for split in (train, holdout)) < 2:
        train = holdout = labelled
    models, pseudo_label_counts = {
        view: _fit_view(view, [train]) for view in VIEWS
    }, dict.fromkeys(VIEWS, 0)
    for round_number in range(1, settings.exchanges + 1):
        candidates = _select_confident_rows(
            examples.filter("label IS NULL"), models, settings.confidence
        )
        candidates = candidates.filter(
            col("offer").isin(
                _find_reliable_view_labels(models, holdout, settings.confidence)
            )
        )
        sampled = _collect_record_batch(
            bounded_sample(
                candidates, round_number * settings.growth, "example", "offer"
            )
        )
        pseudo_labelled = {
            view: sampled.filter(pc.not_equal(sampled["teacher"], view))
            for view in VIEWS
        }
        models = {
            view: _fit_view(view, [train, pseudo_labelled[view]]) for view in VIEWS
        }
        pseudo_label_counts = {view: len(pseudo_labelled[view]) for view in VIEWS}
    targets = _smooth_labels(holdout["label"].to_numpy())
    features = build_view_matrices(holdout)
    calibrations = {
        view: fit_dense(models[view].margins(features[view])[:, None], targets, 0.01)
        for view in VIEWS
    }
    ensemble = fit_dense(
        _compute_calibrated_log_odds(models, calibrations, holdout), targets, 0.1
    )
    return QualityModel(
        tuple(settings.metadata), models, calibrations, ensemble, pseudo_label_counts
    )


def _find_reliable_view_labels(
    models: Mapping[str, LinearModel], holdout: pa.RecordBatch, confidence: float
) -> list[str]:
    """Return each `<view>:<label>` whose confident predictions on `holdout` have precision of at least `confidence`."""
    labels = holdout["label"].to_numpy()
    reliable_pairs = []
    for view, features in build_view_matrices(holdout).items():
        positive_probs = sigmoid(models[view].margins(features))
        for label, probs in enumerate([1 - positive_probs, positive_probs]):
            is_correct = labels[probs >= confidence] == label
            if (
                len(is_correct) >= _MIN_VALIDATION_ROWS
                and is_correct.mean() >= confidence
            ):
                reliable_pairs.append(f"{view}:{label}")
    return reliable_pairs


def _select_confident_rows(
    unlabelled: DataFrame, models: Mapping[str, LinearModel], confidence: float
) -> DataFrame:
    """Return high-confidence rows with the predicting view (`teacher`), pseudo-`label` and combined key (`offer`)."""
    examples = unlabelled.select("example", *_FEATURE_COLUMNS)

    def assign_pseudo_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for view, features in build_view_matrices(batch).items():
                positive_probs = sigmoid(models[view].margins(features))
                confident_idx = np.flatnonzero(
                    np.maximum(positive_probs, 1 - positive_probs) >= confidence
                )
                selected = {
                    name: batch[name].take(confident_idx) for name in batch.schema.names
                }
                yield selected | {
                    "teacher": [view] * len(confident_idx),
                    "label": (positive_probs[confident_idx] >= 0.5).astype(np.int32),
                }

    schema = (
        examples.schema.toNullable().add("teacher", "string").add("label", "integer")
    )
    return map_partitions(examples, assign_pseudo_labels, schema).withColumn(
        "offer", concat_ws(":", "teacher", "label")
    )


def _collect_record_batch(sample: DataFrame) -> pa.RecordBatch:
    table = sample.toArrow().sort_by([("example", "ascending"), ("label", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _fit_view(view: str, batches: list[pa.RecordBatch]) -> LinearModel:
    """Fit the classifier for one view.

    The first batch has ground-truth labels and alone determines feature scaling, which pseudo-labelled outliers
    would otherwise distort.
    """
    features = np.concatenate([build_view_matrices(batch)[view] for batch in batches])
    targets = np.concatenate([batch["label"].to_numpy() for batch in batches])
    return fit_dense(features, targets, _VIEW_PENALTY, typical=len(batches[0]))


def _compute_calibrated_log_odds(
    models: Mapping, calibrations: Mapping, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the calibrated log odds of each row, with one column per view."""
    margins = {
        view: models[view].margins(features)
        for view, features in build_view_matrices(batch).items()
    }
    return np.column_stack(
        [calibrations[view].margins(margins[view][:, None]) for view in VIEWS]
    )


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing to avoid overconfidence when there are few labels."""
    n_positive = np.count_nonzero(labels)
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
