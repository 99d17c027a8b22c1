from dataclasses import asdict

import numpy as np
import pytest

from loglathe.llm import whitening
from loglathe.llm.whitening import (
    Whitening,
    audit_whitening,
    extend_whitening,
    fit_whitening,
    unwhiten,
    whiten,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_multiset, records, collect_tuples

EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0, None, 3.0],
    [float("nan")] * 3,
    [1.0, float("-inf"), 0.0],
    [1.0] * 5000,
    [1e300] * 3,
]


def whiten_locally(vectors, n_components):
    """Return whitened coordinates for all rows and explained variance ratios, using an SVD of the distinct rows."""
    distinct = np.unique(vectors, axis=0).astype(float)
    _, singular_values, components = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    components *= np.sign([max(component, key=abs) for component in components])[
        :, None
    ]
    whitening_matrix = components.T / singular_values * np.sqrt(len(distinct))
    return ((vectors - distinct.mean(axis=0)) @ whitening_matrix)[:, :n_components], (
        singular_values**2 / sum(singular_values**2)
    )[:n_components]


def test_integer_vectors_with_large_offset_match_local_svd(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 9).astype(
        np.int64
    ) + 10**9
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 150, axis=0)])
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    audit_rows = records(
        audit_whitening(with_clashing_columns(df), components=4).orderBy(
            "vec_id", "component"
        )
    )
    coordinates, explained_variance_ratios = whiten_locally(vectors - 10**9, 4)
    assert np.allclose(
        [row["whitened"] for row in audit_rows], coordinates.ravel(), atol=1e-6
    )
    assert np.allclose(
        [row["explained"] for row in audit_rows[:4]],
        explained_variance_ratios,
        rtol=1e-9,
    )
    deviations = np.square(300 * vectors - vectors[:300].sum(axis=0)).sum(axis=1)
    assert [row["deviation"] for row in audit_rows] == np.repeat(deviations, 4).tolist()
    assert {
        (row["n"], row["count"], 0 < row["identity_error"] < 1e-9) for row in audit_rows
    } == {(300, "mine", True)}


def test_uses_one_partition_per_block_and_preserves_edge_case_rows(
    spark, monkeypatch, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(400, 3)) * [5, 1, 0.1]
    rows = [
        *enumerate(vectors.tolist()),
        *((None, vector) for vector in EDGE_CASE_VECTORS),
        (0, vectors[0].tolist()),
    ]
    df = spark.createDataFrame(rows, "vec_id long, `a.b` array<double>")
    df = df.selectExpr("*", "'old' AS whitened", "7 AS row")
    partition_counts = []
    original_cells = whitening._cells

    def record_partition_counts(product):
        partition_counts.append(
            collect_multiset(original_cells(product), "spark_partition_id()")
        )
        return original_cells(product)

    monkeypatch.setattr(whitening, "_cells", record_partition_counts)
    model = fit_whitening(df, "a.b", block_rows=30)
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = Whitening.load(spark, f"{tmp_path}/model.json")
    np.testing.assert_equal(asdict(loaded_model), asdict(model))
    result_df = whiten(df, loaded_model, "a.b", block_rows=30)
    assert [(len(counts), max(counts.values())) for counts in partition_counts] == [
        (16, 1),
        (16, 1),
    ]
    assert result_df.columns == df.columns
    assert collect_multiset(result_df.filter("vec_id IS NULL"), "whitened", "row") == {
        (None, 7): len(EDGE_CASE_VECTORS)
    }
    actual = [
        whitened
        for whitened, in collect_tuples(
            result_df.filter("vec_id IS NOT NULL").orderBy("vec_id"), "whitened"
        )
    ]
    assert np.allclose(actual, whiten_locally(vectors, 3)[0][[0, *range(400)]])


def test_incremental_fit_matches_full_fit_and_reconstructs_projections(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(90, 3)) * [900, 300, 40] + np.arange(90)[:, None] * 7
    ).astype(np.int64)
    invalid_rows = [
        (90, None),
        (91, []),
        (92, [1, None, 3]),
        *((vec_id, [vec_id] * 2) for vec_id in range(93, 200)),
    ]
    df = spark.createDataFrame(
        [*enumerate((vectors + 10**9).tolist()), *invalid_rows],
        "vec_id long, embedding array<long>",
    )
    first_batch_df = df.filter("vec_id < 40")
    model = extend_whitening(
        fit_whitening(first_batch_df),
        df.filter("vec_id >= 25"),
        components=2,
        seen=first_batch_df,
    )
    assert (model.moments.count, model.moments.sums) == (
        90,
        tuple((vectors + 10**9).sum(axis=0)),
    )
    assert np.allclose(
        model.moments.covariance, np.cov(vectors.T, bias=True), rtol=1e-12
    )
    assert extend_whitening(model, df.limit(0)).moments is model.moments

    result_df = unwhiten(
        whiten(df.selectExpr("*", "'old' AS restored"), model), model
    ).orderBy("vec_id")
    whitened, restored = zip(*collect_tuples(result_df, "whitened", "restored"))
    assert np.allclose(whitened[:90], whiten_locally(vectors, 2)[0], atol=1e-6)
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    low_rank_approx = u[:, :2] * singular_values[:2] @ vt[:2] + vectors.mean(axis=0)
    assert np.allclose(
        np.array(restored[:90]) - 10**9, low_rank_approx, atol=1e-4
    ) and restored[90:] == (None,) * len(invalid_rows)


def test_drops_zero_variance_components_and_handles_equal_eigenvalues(spark):
    rank_deficient_rows = [
        (vec_id, [x, y, x + y, 3])
        for vec_id, (x, y) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1)])
    ]
    equal_variance_rows = [
        (vec_id, vector)
        for vec_id, vector in enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]])
    ]
    for rows in rank_deficient_rows, equal_variance_rows:
        audit_df = audit_whitening(
            spark.createDataFrame(rows, "vec_id long, embedding array<int>"),
            components=16,
        )
        assert collect_multiset(audit_df, "component", "identity_error < 1e-9") == {
            (1, True): 4,
            (2, True): 4,
        }


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_fewer_than_two_distinct_vectors_produce_no_components(
    spark, tmp_path, vectors
):
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<float>"
    )
    assert audit_whitening(df).count() == 0
    model = fit_whitening(df)
    assert collect_tuples(unwhiten(whiten(df, model), model), "restored") == [
        (None,)
    ] * len(vectors)
    model.save(spark, f"{tmp_path}/model.json")
    assert collect_tuples(
        whiten(df, Whitening.load(spark, f"{tmp_path}/model.json")), "whitened"
    ) == [(None,)] * len(vectors)
