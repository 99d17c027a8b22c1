"""Behaviour-based crawler detection, which also finds crawlers that send an ordinary user agent."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, lit

from loglathe.plans.lineage import materialize
from loglathe.storage import Location

# Per-hit predicates. Each feature is the fraction of a client's hits that match the predicate.
HIT_FEATURES = {
    "no referrer": "referrer IS NULL",
    "robots file": "startswith(request, '/robots.txt')",
    "feed or site map": "request RLIKE '(?i)[.](xml|rss|atom)([?]|$)'",
    "image, style or script": "request RLIKE '(?i)[.](png|jpe?g|gif|ico|svg|css|js|woff2?)([?]|$)'",
    "query string": "contains(request, '?')",
    "HEAD": "verb = 'HEAD'",
    "POST": "verb = 'POST'",
    "old protocol": "httpversion = '1.0'",
    "not modified": "response = 304",
    "error": "response >= 400",
    "night": "pmod(unix_seconds(ts), 86400) < 6 * 3600",
}
# Per-client aggregates, log-transformed before use as features.
CLIENT_FEATURES = {
    "hits": "count(*)",
    "mean size": "avg(bytes)",
    "seconds per hit": "(unix_seconds(max(ts)) - unix_seconds(min(ts))) / count(*)",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelMetrics:
    """Evaluation metrics for the holdout set. `area_under_roc` is None unless both classes are present."""

    crawlers: int
    others: int
    area_under_roc: float | None


def client_profiles(hits: DataFrame) -> DataFrame:
    """Build one row per `clientip` with behavioural `features` that exclude the user agent.

    The `is_crawler` label is true if the client ever sent a crawler user agent. About a third of the
    clients, selected by their minimum `hit_id`, are marked `held_out` and excluded from training.
    """
    fraction_exprs = [
        f"count_if({predicate}) / count(*)" for predicate in HIT_FEATURES.values()
    ]
    log_exprs = [
        f"log1p(greatest({aggregate}, 0))" for aggregate in CLIENT_FEATURES.values()
    ]
    return (
        hits.filter("clientip IS NOT NULL")
        .groupBy("clientip")
        .agg(
            expr("bool_or(useragent.device <=> 'Spider') AS is_crawler"),
            expr("pmod(min(hit_id), 3) = 0 AS held_out"),
            expr(f"array({', '.join(fraction_exprs + log_exprs)}) AS features"),
        )
        .withColumn("features", array_to_vector(col("features")))
    )


def train(profiles: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the clients that are not held out."""
    # Add one zero-vector example per class as a prior, so fitting succeeds even on an empty training set.
    zero_vector = array_to_vector(
        array_repeat(lit(0.0), len(HIT_FEATURES) + len(CLIENT_FEATURES))
    )
    prior = profiles.sparkSession.range(2, numPartitions=1).select(
        expr("double(id) AS label"), zero_vector
    )
    training_set = profiles.filter("NOT held_out").selectExpr(
        "double(is_crawler) AS label", "features"
    )
    return LogisticRegression(
        regParam=0.01, maxIter=50, tol=1e-4, family="binomial"
    ).fit(training_set.union(prior))


def score(model: LogisticRegressionModel, profiles: DataFrame) -> DataFrame:
    """Replace each profile's features with `score`, the predicted crawler probability from 0 to 1."""
    probability = F.round(vector_to_array(col("probability"))[1], 8)
    return model.transform(profiles).select(
        "clientip", "is_crawler", "held_out", probability.alias("score")
    )


def evaluate_holdout(scores: DataFrame) -> ModelMetrics:
    """Compute class counts and ROC AUC on the holdout set."""
    holdout = scores.filter("held_out").selectExpr(
        "score", "double(is_crawler) AS label"
    )
    positives, negatives = holdout.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout)
        if positives and negatives
        else None
    )
    return ModelMetrics(positives, negatives, auc)


def train_and_score_crawlers(hits: DataFrame, model_path: str) -> DataFrame:
    """Train a model, save it and its `ModelMetrics` in the new directory `model_path`, and score all clients."""
    profiles = materialize(client_profiles(hits))
    model = train(profiles)
    model.save(f"{model_path}/model")
    scores = score(model, profiles)
    metrics = evaluate_holdout(scores)
    Location(hits.sparkSession, f"{model_path}/quality.json").write_text(
        json.dumps(asdict(metrics))
    )
    _log.info("saved a crawler model of %s in %s", metrics, model_path)
    return scores


def load_model_metrics(spark: SparkSession, model_path: str) -> ModelMetrics:
    """Load the evaluation metrics saved when the model was trained."""
    return ModelMetrics(
        **json.loads(Location(spark, f"{model_path}/quality.json").read_text())
    )


def score_with_saved_model(hits: DataFrame, model_path: str) -> DataFrame:
    """Score the clients in `hits` with a previously saved model."""
    return score(
        LogisticRegressionModel.load(f"{model_path}/model"), client_profiles(hits)
    )
