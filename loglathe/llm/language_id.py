"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The training texts of each
language are clustered with spherical k-means, and a text is assigned the language of the centroid with the highest
cosine similarity. It is rejected if it is much farther from that centroid than training texts of the same length.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, xxhash64

from loglathe.llm.corpus import bounded_sample, whole_text, with_struct_fields
from loglathe.llm.words import as_numpy
from loglathe.llm.workers import map_partitions, map_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 15
_TEXTS_PER_MATRIX = 64


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length `centroids`, their `languages`, and the expected text-to-centroid distance for each language.

    Distance is the squared tangent of the angle. Due to sampling noise, it is roughly `spread + noise / n` for a
    text with n n-grams, so shorter texts are allowed a larger distance.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    spread: np.ndarray
    noise: np.ndarray

    def predict(self, texts: pa.Array, tolerance: float) -> dict:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for indices, vectors, lengths in (
            _iter_tfidf_vectors(texts, self.idf) if len(self.centroids) else ()
        ):
            similarities = vectors @ self.centroids.T
            nearest = similarities.argmax(axis=1)
            expected_scores = 1 / np.sqrt(
                1 + self.spread[nearest] + self.noise[nearest] / lengths
            )
            languages[indices], scores[indices] = self.languages[
                nearest
            ], similarities.max(axis=1).clip(0, 1)
            rejected[indices] = scores[indices] < tolerance * expected_scores
        return {"lang_pred": languages, "score": scores.round(4), "rejected": rejected}


def train_language_model(
    docs: DataFrame, num_centroids: int = 4, max_texts: int = 1500
) -> LanguageModel:
    """Train a model on rows that have a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. For each language, up to `num_centroids` centroids are
    fitted on at most `max_texts` distinct texts. With no usable rows, the model predicts `und` for every text.
    """
    labeled_docs = docs.select(
        col("lang").cast("string"), whole_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    if docs.agg(count_distinct("lang")).first()[0] > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} different values, so it does not hold language codes"
        )
    idf = _compute_idf(labeled_docs)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for indices, vectors, lengths in _iter_tfidf_vectors(batch["text"], idf):
                metadata = {
                    name: batch[name].take(indices) for name in ("lang", "text_hash")
                }
                yield metadata | {
                    "length": lengths,
                    "vector": [row.tobytes() for row in vectors.astype(np.float16)],
                }

    def fit_centroids(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("text_hash")
        vectors = np.stack(
            [np.frombuffer(row.as_buffer(), np.float16) for row in texts["vector"]],
            dtype=np.float32,
        )
        centroids = _spherical_k_means(vectors, num_centroids)
        spread, noise = _estimate_spread_and_noise(
            (vectors @ centroids.T).max(axis=1), texts["length"].to_numpy()
        )
        language_stats = {
            "lang": texts["lang"][0].as_py(),
            "spread": spread,
            "noise": noise,
        }
        return pa.Table.from_pylist(
            [language_stats | {"centroid": row.tobytes()} for row in centroids]
        )

    sample = bounded_sample(
        labeled_docs.withColumn("text_hash", xxhash64("text")),
        max_texts,
        "text_hash",
        "lang",
    )
    vectorized = map_partitions(
        sample, vectorize, "lang string, text_hash long, length long, vector binary"
    )
    fitted = vectorized.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, spread double, noise double, centroid binary"
    )
    rows = sorted(fitted.collect())
    return LanguageModel(
        idf,
        np.frombuffer(b"".join(row.centroid for row in rows), np.float32).reshape(
            -1, _NUM_FEATURES
        ),
        np.array([row.lang for row in rows], object),
        np.array([row.spread for row in rows]),
        np.array([row.noise for row in rows]),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected`, based only on the full `text`.

    A text is rejected if its score is below `tolerance` times the expected score for its language and length;
    `lang_pred` still holds the nearest language. Null texts and texts with no letters are labeled `und`, score 0
    and are rejected. Ties are broken alphabetically by language. All rows are preserved, including duplicates.
    Existing columns with these three names are overwritten, and empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        map_texts(
            docs.sparkSession,
            whole_text(),
            lambda texts: broadcast_model.value.predict(texts, tolerance),
            schema,
        ),
    )


@functools.cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, np.uint32(32))


def _count_ngrams(text: str) -> np.ndarray:
    """Count hashed n-grams, collapsing each run of non-letter characters into a single space."""
    code_points = _build_letter_lookup().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != 32
    if not is_letter.any():
        return np.zeros(_NUM_FEATURES, np.int64)
    code_points = code_points[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        )
    return np.bincount(
        np.concatenate(ngram_hashes) >> np.uint32(32 - _FEATURE_BITS),
        minlength=_NUM_FEATURES,
    )


def _iter_count_matrices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, n-gram counts), skipping texts with no letters."""
    lowercased = as_numpy(pc.utf8_lower(texts))
    for start in range(0, len(lowercased), _TEXTS_PER_MATRIX):
        counts = np.stack(
            list(map(_count_ngrams, lowercased[start : start + _TEXTS_PER_MATRIX])),
            dtype=np.float32,
        )
        indices = np.flatnonzero(counts.any(axis=1))
        yield start + indices, counts[indices]


def _iter_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, normalized TF-IDF vectors, n-gram totals), skipping texts with no letters."""
    for indices, counts in _iter_count_matrices(texts):
        yield indices, _l2_normalize(np.sqrt(counts) * idf), counts.sum(axis=1).astype(
            np.int64
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _compute_idf(labeled_docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The extra last element holds the total document count.
        totals = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for indices, counts in _iter_count_matrices(batch["text"]):
                totals += np.append(np.count_nonzero(counts, axis=0), len(indices))
        yield {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}

    partial_counts = map_partitions(
        labeled_docs.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    totals = np.zeros(_NUM_FEATURES + 1)
    for feature, doc_frequency in (
        partial_counts.groupBy("feature").sum("texts").collect()
    ):
        totals[feature] = doc_frequency
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to `k` unit-length centroids. Rows arrive in hash order, so round-robin initialization is random.

    A cluster that shrinks below a quarter of the initial average size is dropped, since it only collects
    mixed-language and mislabeled texts.
    """
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        clusters = np.flatnonzero(4 * k * np.bincount(assignments) >= len(vectors))
        centroids = _l2_normalize(
            (clusters[:, None] == assignments).astype(np.float32) @ vectors
        )
        assignments, previous = (vectors @ centroids.T).argmax(axis=1), assignments
        if np.array_equal(assignments, previous):
            break
    return centroids


def _estimate_spread_and_noise(
    similarities: np.ndarray, lengths: np.ndarray
) -> tuple[float, float]:
    """Estimate `spread` from the longest 10% of texts and `noise` from the shortest 10%.

    Medians keep the estimates robust to outliers.
    """
    distances = np.maximum(0, 1 / np.square(similarities, dtype=np.float64) - 1)
    is_short = lengths <= np.quantile(lengths, 0.1)
    is_long = lengths >= np.quantile(lengths, 0.9)
    return float(np.median(distances[is_long])), float(
        np.median(distances[is_short] * lengths[is_short])
    )
