"""PCA whitening: transform embeddings so that their components are uncorrelated and have unit variance.

Vectors are centred before any multiplication, so a large common offset causes no loss of precision. The scatter matrix
and the projection are computed as distributed block matrix products. Only the mean and matrices sized by the vector
dimension are collected to the driver, which runs the eigendecomposition.

Rows whose vector is null or contains a null or non-finite element are dropped. Short vectors are zero-padded, and rows
are not deduplicated. Zero-variance directions cannot be scaled to unit variance and are discarded, so an input with
fewer than two distinct vectors yields no components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    expr,
    forall,
    lit,
    posexplode,
    struct,
    zip_with,
)

from tickmend.llm.block_rows import BlockedVectors, center_and_pad
from tickmend.llm.frames import scratch_steps


@dataclass(frozen=True)
class BlockConfig:
    """Limits on values per block (`block_values`) and blocks per product (`panel_blocks`). Neither affects results."""

    block_values: int = 2**17
    panel_blocks: int = 2**18

    def rows(
        self, vectors: DataFrame, column: str, mean: np.ndarray, count: int
    ) -> BlockedVectors:
        """Split `count` vectors into blocks centred on `mean`. Small inputs get one block per core."""
        rows_per_core = math.ceil(
            count / vectors.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_block = max(min(self.block_values // len(mean), rows_per_core), 1)
        return BlockedVectors(vectors, column, mean, rows_per_block, self.panel_blocks)


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the input `moments` and principal `axes` (columns) in descending `variances` order."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to multiply centred rows by."""
        return self.axes / np.sqrt(self.variances)


def filter_valid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the rows whose vector is non-null and contains only finite elements."""
    return vectors.filter(forall(column, lambda x: F.abs(x.cast("double")) < math.inf))


def fit_whitening(
    vectors: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    blocking: BlockConfig = BlockConfig(),
) -> Whitening:
    """Fit up to `n_components` components on the valid vectors. Each axis's largest-magnitude element is positive."""
    spark = vectors.sparkSession
    vector_df = _split_vector_column(vectors, column).select("vector")
    count, mean = _count_and_mean(vector_df)
    scatter = np.zeros((0, 0))
    if len(mean):
        with scratch_steps(spark):
            scatter = blocking.rows(vector_df, "vector", mean, count).scatter()
    return _compute_principal_axes(Moments(count, mean, scatter / count), n_components)


def whiten(
    vectors: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the valid rows with `column` replaced by its whitened components and all other columns unchanged.

    The vectors may differ from those used for fitting. Elements beyond the fitted dimension are ignored.
    """
    if not len(whitening.variances):
        return _with_empty_vectors(vectors, column)
    mean = whitening.moments.mean
    vector_df = _split_vector_column(vectors, column).withColumn(
        "vector", F.slice("vector", 1, len(mean))
    )
    with scratch_steps(vectors.sparkSession) as materialize:
        blocks = blocking.rows(vector_df, "vector", mean, vector_df.count())
        return _merge_vector_column(
            blocks.times(whitening.matrix, "vector", materialize), column
        )


def fit_and_whiten(
    vectors: DataFrame,
    n_components: int | None = None,
    column: str = "embedding",
    blocking: BlockConfig = BlockConfig(),
) -> tuple[Whitening, DataFrame]:
    """Combine `fit_whitening` and `whiten`, centring and blocking the vectors only once for both matrix products."""
    vector_df = _split_vector_column(vectors, column)
    count, mean = _count_and_mean(vector_df)
    if not len(mean):
        return _compute_principal_axes(
            Moments(count, mean, np.zeros((0, 0))), n_components
        ), _with_empty_vectors(vectors, column)
    with scratch_steps(vectors.sparkSession) as materialize:
        blocks = blocking.rows(vector_df, "vector", mean, count)
        whitening = _compute_principal_axes(
            Moments(count, mean, blocks.scatter() / count), n_components
        )
        if not len(whitening.variances):
            return whitening, _with_empty_vectors(vectors, column)
        return whitening, _merge_vector_column(
            blocks.times(whitening.matrix, "vector", materialize), column
        )


def unwhiten(
    whitened: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Invert `whiten`, for example to map cluster centroids back to the original space.

    With all components this recovers the original vectors. With fewer it returns their projection onto the subspace
    those components span around the mean, and with none it returns the mean.
    """
    mean = lit(whitening.moments.mean.tolist()).cast("array<double>")
    n_components = len(whitening.variances)
    if not n_components:
        return filter_valid_vectors(whitened, column).withColumn(column, mean)
    vector_df = _split_vector_column(whitened, column).withColumn(
        "vector", F.slice("vector", 1, n_components)
    )
    with scratch_steps(whitened.sparkSession) as materialize:
        blocks = blocking.rows(
            vector_df, "vector", np.zeros(n_components), vector_df.count()
        )
        centered_df = blocks.times(
            (whitening.axes * np.sqrt(whitening.variances)).T, "vector", materialize
        )
    return _merge_vector_column(
        centered_df.withColumn("vector", zip_with("vector", mean, lambda x, y: x + y)),
        column,
    )


def identity_error(whitened: DataFrame, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the vectors' covariance and the identity matrix, or 0 if empty.

    Each task computes the scatter matrix of its own partition, so this check is independent of the block matrix code.
    """
    vector_df = _split_vector_column(whitened, column).select("vector")
    count, mean = _count_and_mean(vector_df)
    if not len(mean):
        return 0.0

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            block = center_and_pad(batch["vector"], mean, batch.num_rows)
            scatter += block.T @ block
        row_idx, col_idx = np.triu_indices(len(mean))
        yield pa.record_batch(
            {"down": row_idx, "across": col_idx, "product": scatter[row_idx, col_idx]}
        )

    entries = vector_df.mapInArrow(
        compute_scatter, "down long, across long, product double"
    ).groupBy("down", "across")
    errors = entries.agg(
        expr(f"abs(sum(product) / {count} - double(down = across)) AS error")
    )
    return errors.agg(F.max("error")).first()[0]


def _split_vector_column(vectors: DataFrame, column: str) -> DataFrame:
    """Select each valid `vector`, packing the other columns into a `row` struct to avoid name collisions."""
    row_struct = struct("*").withField(column, lit(0)).alias("row")
    return filter_valid_vectors(vectors, column).select(
        row_struct, col(column).cast("array<double>").alias("vector")
    )


def _merge_vector_column(df: DataFrame, column: str) -> DataFrame:
    return df.select(col("row").withField(column, col("vector")).alias("row")).select(
        "row.*"
    )


def _with_empty_vectors(vectors: DataFrame, column: str) -> DataFrame:
    return filter_valid_vectors(vectors, column).withColumn(
        column, array().cast("array<double>")
    )


def _count_and_mean(df: DataFrame) -> tuple[int, np.ndarray]:
    # Prepend 1.0 so that the same aggregation also yields the row count.
    elements = df.select(posexplode(array_prepend("vector", 1.0)))
    count, *sums = [
        total for _, total in sorted(elements.groupBy("pos").sum("col").collect())
    ] or [0]
    return int(count), np.array(sums) / count


def _compute_principal_axes(moments: Moments, n_components: int | None) -> Whitening:
    variances, axes = np.linalg.eigh(moments.covariance)
    # Variances below the noise floor are rounding error from the eigendecomposition or the centring.
    tolerance = len(variances) * np.finfo(float).eps
    noise_floor = (
        tolerance * variances.max(initial=0)
        + (tolerance * np.linalg.norm(moments.mean)) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_components]
    signs = [np.sign(max(axes[:, index], key=abs)) for index in top_indices]
    return Whitening(moments, axes[:, top_indices] * signs, variances[top_indices])
