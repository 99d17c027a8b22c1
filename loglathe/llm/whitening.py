"""PCA whitening of embeddings with MLlib's distributed block matrices.

Centred vectors are grouped into row blocks. Multiplying the transposed blocks by the blocks gives the scatter matrix,
whose eigenvectors are computed on the driver. A second block multiplication by the whitening matrix projects the rows.

`BlockMatrix` multiplication is partitioned by output block, and a task holds all input blocks that its outputs need.
For a tall matrix, the naive products have only one output block or one column of them. The blocks are therefore
arranged on a square grid, where each gets its own output block and thus its own task.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    unwrap_udt,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from loglathe.functions.sql import identifier
from loglathe.llm.corpus import (
    make_temp_column_name,
    with_struct_fields,
    working_tables,
)
from loglathe.plans.lineage import cached, materialize
from loglathe.storage import Location

BLOCK_ROWS = 8192

# Larger values would overflow the sums of squares. NaN also fails this bound, as Spark orders it above every number.
_MAX_ABS_VALUE = 1e140
# Components with less than this fraction of the largest variance contain only rounding noise.
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """Summary statistics of `count` vectors. Integer `sums` are exact; `covariance` is the population covariance."""

    count: int
    sums: tuple[int | float, ...]
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments. Only the difference of means is squared, avoiding catastrophic cancellation."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        pairs = list(zip(self.sums, other.sums, strict=True))
        sums = tuple(a + b for a, b in pairs)
        delta = np.array(
            [
                (a * other.count - b * self.count) / (self.count * other.count)
                for a, b in pairs
            ]
        )
        frac_a = self.count / count
        frac_b = other.count / count
        covariance = (
            frac_a * self.covariance
            + frac_b * other.covariance
            + frac_a * frac_b * np.outer(delta, delta)
        )
        return Moments(
            count, sums, np.array([total / count for total in sums]), covariance
        )


@dataclass(frozen=True)
class Whitening:
    """A whitening model. Columns of `components` are unit eigenvectors of the covariance, by descending `variances`."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Build a model from the top `components` principal components, or all with non-negligible variance."""
        variances, eigenvectors = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            variances > _MIN_VARIANCE * variances.max(initial=0)
        )[::-1][:components]
        signs = [
            np.sign(max(eigenvector, key=abs))
            for eigenvector in eigenvectors.T[top_indices]
        ]
        return cls(
            moments, eigenvectors[:, top_indices] * signs, variances[top_indices]
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance."""
        return self.variances / np.trace(self.moments.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file at full precision, so later vectors are projected into the same space."""
        Location(spark, path).write_text(
            json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        saved = json.loads(Location(spark, path).read_text())
        count, sums, mean, covariance = (
            saved["moments"][name] for name in ("count", "sums", "mean", "covariance")
        )
        dim = len(sums)
        variances = np.array(saved["variances"])
        moments = Moments(
            count, tuple(sums), np.array(mean), np.reshape(covariance, (dim, dim))
        )
        return cls(
            moments, np.reshape(saved["components"], (dim, len(variances))), variances
        )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite numbers within `_MAX_ABS_VALUE`."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < _MAX_ABS_VALUE)
    return coalesce((array_size(vector) > 0) & is_finite, lit(False))


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> Whitening:
    """Fit the top `components` principal components (all by default) of the distinct vectors in `column`.

    Vectors are deduplicated so that duplicates cannot bias the components. Invalid vectors are excluded, as are those
    without the most common dimension (the larger in a tie). Zero-variance components are dropped, so n vectors give
    fewer than n components and an empty table gives none. Each component's largest-magnitude element is positive;
    equal variances give an arbitrary basis of their subspace. `block_rows` affects task memory, not the result.
    """
    return Whitening.of(
        compute_moments(df.select(identifier(column)).distinct(), column, block_rows),
        components,
    )


def extend_whitening(
    model: Whitening,
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    seen: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> Whitening:
    """Incrementally refit the model with the vectors in `df`, computing moments only for the new vectors.

    If `seen` holds the model's training vectors, the result equals `fit_whitening` on the union of both tables.
    Without it, a vector present in both counts twice. Invalid vectors and those with a different dimension from the
    model are excluded, and an empty table adds nothing. The components change, so earlier vectors must be re-whitened.
    """
    vector = col(identifier(column))
    new_vectors = (
        df.select(vector).distinct()
        if seen is None
        else df.select(vector).subtract(seen.select(vector))
    )
    if model.moments.count:
        new_vectors = new_vectors.where(array_size(vector) == len(model.components))
    return Whitening.of(
        model.moments + compute_moments(new_vectors, column, block_rows), components
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `whitened`: each vector centred, projected onto the components and scaled to unit variance.

    All rows, including duplicates, and other columns are preserved; an existing `whitened` is replaced. The result is
    null if the vector is invalid, its dimension differs from the model's, or the model has no components.
    """
    weights = model.components / np.sqrt(model.variances)
    return _with_projection(
        df, column, "whitened", model.moments.mean, weights, block_rows
    )


def unwhiten(
    df: DataFrame,
    model: Whitening,
    column: str = "whitened",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `restored`: the reconstructed input vector. Anything outside the span of the model's components is lost.

    Invalid vectors, other columns and column name collisions are handled as in `whiten`.
    """
    weights = (model.components * np.sqrt(model.variances)).T
    origin = np.zeros(len(model.variances))
    centred = _with_projection(df, column, "restored", origin, weights, block_rows)
    mean = lit(model.moments.mean.tolist()).cast("array<double>")
    return centred.withColumn(
        "restored", zip_with("restored", mean, lambda x, mu: x + mu)
    )


def compute_moments(
    df: DataFrame, column: str, block_rows: int = BLOCK_ROWS
) -> Moments:
    """Compute the moments of the valid vectors with the most common dimension, centring them before multiplying."""
    vectors = df.select(col(identifier(column)).alias("vector")).where(
        is_valid_vector(col("vector"))
    )
    is_integral = isinstance(vectors.schema[0].dataType.elementType, IntegralType)
    with working_tables(df.sparkSession) as store:
        rows = store(vectors.withColumn("row", monotonically_increasing_id()))
        dim_counts = rows.groupBy(size("vector").alias("width")).count()
        dim, count = dim_counts.orderBy(desc("count"), desc("width")).first() or (0, 0)
        if not count:
            return Moments(0, (), np.zeros(0), np.zeros((0, 0)))
        rows = rows.where(size("vector") == dim)
        totals = _elementwise_sum(
            rows, "vector", "decimal(20, 0)" if is_integral else "double"
        ).to_pylist()
        sums = tuple(map(int if is_integral else float, totals))
        mean = np.array([total / count for total in sums])
        return Moments(
            count, sums, mean, _Grid.of(rows, block_rows).scatter(mean) / count
        )


def audit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> DataFrame:
    """Fit and apply a whitening model, returning one row per whitened vector and 1-based `component`.

    Each row has the other columns of `df`, the coordinate `whitened`, the component's `explained` variance ratio,
    the number of distinct vectors `n`, and `deviation`: the squared distance from the mean times n squared.
    For integer vectors, `deviation` is exact, or null on overflow. `identity_error` is the maximum absolute
    difference between the identity matrix and the empirical covariance of the distinct vectors after whitening.
    """
    model = fit_whitening(df, column, components)
    vector = col(identifier(column))
    whitened = whiten(df, model, column).where("whitened IS NOT NULL")
    deduplicated = whitened.select(vector.alias("vector"), "whitened").dropDuplicates(
        ["vector"]
    )
    covariance = compute_moments(deduplicated, "whitened").covariance
    count = lit(model.moments.count).cast("long")
    sums = list(model.moments.sums) or [0]
    deltas = zip_with(
        vector, lit(sums), lambda x, total: try_subtract(try_multiply(count, x), total)
    )
    dtype = "long" if isinstance(sums[0], int) else "double"
    squares = transform(
        deltas.try_cast(f"array<{dtype}>"), lambda delta: try_multiply(delta, delta)
    )
    per_vector = struct(
        count.alias("n"),
        aggregate(squares, lit(0).cast(dtype), try_add).alias("deviation"),
    )
    pos_col = make_temp_column_name()
    value_col = make_temp_column_name()
    per_component = struct(
        (col(pos_col) + 1).alias("component"),
        col(value_col).alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), pos_col).alias(
            "explained"
        ),
        lit(float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))).alias(
            "identity_error"
        ),
    )
    exploded = with_struct_fields(whitened, per_vector).select(
        "*", posexplode("whitened").alias(pos_col, value_col)
    )
    return with_struct_fields(exploded.drop(vector), per_component).drop(
        pos_col, value_col
    )


def _with_projection(
    df: DataFrame,
    column: str,
    target: str,
    mean: np.ndarray,
    weights: np.ndarray,
    block_rows: int,
) -> DataFrame:
    """Add `target` as `(vector - mean) @ weights`, or null if the vector is invalid or has the wrong dimension."""
    if not weights.size:
        return df.withColumn(target, lit(None).cast("array<double>"))
    id_col = make_temp_column_name()
    result_col = make_temp_column_name()
    vector = col(identifier(column))
    with working_tables(df.sparkSession) as store:
        rows = store(df.withColumn(id_col, monotonically_increasing_id()))
        valid_rows = rows.where(
            is_valid_vector(vector) & (array_size(vector) == len(mean))
        )
        projected = _Grid.of(
            valid_rows.select(id_col, vector).toDF("row", "vector"), block_rows
        ).project(mean, weights)
        joined = rows.join(projected.toDF(id_col, result_col), id_col, "left")
        return materialize(
            joined.withColumn(target, col(result_col)).drop(id_col, result_col)
        )


@dataclass(frozen=True)
class _Grid:
    """Vectors with a unique `row` ID, hash-partitioned into `side` x `side` blocks of at most `height` rows."""

    rows: DataFrame
    side: int
    height: int

    @classmethod
    def of(cls, materialized: DataFrame, block_rows: int) -> "_Grid":
        side = max(1, math.ceil(math.sqrt(materialized.count() / block_rows)))
        rows = materialized.withColumn(
            "block", pmod(xxhash64("row"), side**2).cast("int")
        )
        return cls(
            rows,
            side,
            rows.groupBy("block").count().agg(F.max("count")).first()[0] or 1,
        )

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix. Each block of the product holds one input block's partial sum."""
        with cached(self._centred_blocks(mean)) as blocks:
            left, right = (
                self._matrix(
                    blocks, len(mean), "block", col_expr, block_rows=self.side**2
                )
                for col_expr in (f"block div {self.side}", f"block % {self.side}")
            )
            partial_sums = _cells(left.transpose().multiply(right))
            return (
                _elementwise_sum(partial_sums, "values", "double")
                .to_numpy()
                .reshape(len(mean), len(mean))
            )

    def project(self, mean: np.ndarray, weights: np.ndarray) -> DataFrame:
        """Project each `row`'s centred vector by multiplying the grid by a block-diagonal matrix of `weights`."""
        (dim, out_dim), side = weights.shape, self.side
        dense = DenseMatrix(dim, out_dim, weights.ravel(order="F"))
        diagonal = self.rows.sparkSession.sparkContext.range(side, numSlices=side).map(
            lambda i: ((i, i), dense)
        )
        grid = self._matrix(
            self._centred_blocks(mean),
            dim,
            f"block div {side}",
            f"block % {side}",
            block_rows=side,
        )
        product = grid.multiply(
            BlockMatrix(diagonal, dim, out_dim, side * dim, side * out_dim)
        )
        row_ids = self.rows.groupBy("block").agg(
            sort_array(collect_list("row")).alias("rows")
        )
        coordinates = f"transform(sequence(0, {out_dim - 1}), component -> values[component * {self.height} + place])"
        return (
            _cells(product)
            .join(row_ids, expr(f"block = cell_row * {side} + cell_column"))
            .selectExpr(
                f"inline(transform(rows, (row, place) -> struct(row, {coordinates})))"
            )
        )

    def _centred_blocks(self, mean: np.ndarray) -> DataFrame:
        """Return one `matrix` of centred vectors per `block`, sorted by `row` and zero-padded to `height` rows."""
        schema = StructType().add("block", "integer").add("matrix", MatrixUDT())
        arrow_schema = to_arrow_schema(schema)
        height = self.height
        width = len(mean)

        def build_block(rows: pa.Table) -> pa.Table:
            values = np.zeros((height, width))
            values[: len(rows)] = (
                pc.list_flatten(rows.sort_by("row")["vector"])
                .to_numpy()
                .reshape(-1, width)
                - mean
            )
            dense = {
                "type": 1,
                "numRows": height,
                "numCols": width,
                "values": values.ravel(),
                "isTransposed": True,
            }
            return pa.Table.from_pylist(
                [{"block": rows["block"][0].as_py(), "matrix": dense}], arrow_schema
            )

        return (
            self.rows.repartitionById(self.side**2, "block")
            .groupBy("block")
            .applyInArrow(build_block, schema)
        )

    def _matrix(
        self,
        blocks: DataFrame,
        width: int,
        row_expr: str,
        col_expr: str,
        block_rows: int,
    ) -> BlockMatrix:
        """Build a matrix of `block_rows` x `side` blocks, placed at (`row_expr`, `col_expr`), with zeros elsewhere."""
        indexed_blocks = blocks.selectExpr(
            f"struct(bigint({row_expr}) AS i, bigint({col_expr}) AS j)", "matrix"
        )
        shape = self.height, width, block_rows * self.height, self.side * width
        # The RDD constructor makes the same call, but first deserializes every element into a Python object.
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", indexed_blocks, *shape), *shape
        )


def _cells(product: BlockMatrix) -> DataFrame:
    """Return `cell_row`, `cell_column` and the column-major `values` for each block of a matrix product."""
    blocks = callMLlibFunc(
        "getMatrixBlocks", product._java_matrix_wrapper._java_model
    ).toDF("cell", "matrix")
    return blocks.select("cell.*", unwrap_udt("matrix")["values"]).toDF(
        "cell_row", "cell_column", "values"
    )


def _elementwise_sum(df: DataFrame, column: str, kind: str) -> pa.ChunkedArray:
    """Sum equal-length arrays element-wise, casting the elements to the SQL type `kind`."""
    sums = (
        df.select(posexplode(column))
        .groupBy("pos")
        .agg(F.sum(col("col").cast(kind)).alias("total"))
    )
    return sums.toArrow().sort_by("pos")["total"]
