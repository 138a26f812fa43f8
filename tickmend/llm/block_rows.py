"""Represent a vector column as an MLlib `BlockMatrix` and compute the two tall-matrix products used in whitening.

`BlockMatrix.multiply` partitions its work by output block, over a square grid of tasks. By default it would compute
a scatter matrix (a single block) in one task, and a projection (a single column of blocks) with only the square root
of the desired parallelism. `BlockedVectors` lays out both products so that each task processes a few blocks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickmend.llm.batches import unflatten_lists, flatten_lists
from tickmend.operators.frames import union_all
from tickmend.session import session_defaults, stage

# Each row of the staged table holds an entire block, so the Parquet reader and Arrow batches must stay small.
_BLOCK_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_BLOCKS_PER_TASK = 16


class BlockedVectors:
    """A mean-centered vector column, staged as matrix blocks of `height` rows.

    Each task packs its own partition, which avoids a shuffle, and zero-pads its last block, which does not affect
    any product. The remaining columns are stored alongside each block. MLlib collects a product's block indices on
    the driver, so each multiplication is limited to `panel_blocks` blocks.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        mean: np.ndarray,
        height: int,
        panel_blocks: int,
    ):
        self._height = height
        self._width = len(mean)
        self._panel_blocks = panel_blocks
        self._others = rows.drop(column).schema
        schema = StructType.fromDDL("task long, position long, others binary").add(
            "matrix", MatrixUDT()
        )
        pack_fn = partial(
            _pack_blocks,
            column=column,
            mean=mean,
            height=height,
            layout=to_arrow_schema(schema),
        )
        blocks_df = stage(rows.mapInArrow(pack_fn, schema))
        n_tasks, n_positions = blocks_df.selectExpr(
            "coalesce(max(task), 0) + 1", "coalesce(max(position), 0) + 1"
        ).first()
        self._blocks = blocks_df.withColumn(
            "number", col("task") * n_positions + col("position")
        )
        self._positions = n_positions
        self._n_blocks = n_tasks * n_positions

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X`, splitting the long inner dimension across tasks."""
        total = np.zeros((self._width, self._width))
        with session_defaults(self._blocks.sparkSession, _BLOCK_CONF):
            for panel_df, n_blocks, n_tasks in self._panels():
                tall_matrix = _to_block_matrix(
                    panel_df, self._height, self._width, n_blocks, 1
                )
                # Only the JVM API accepts the number of inner-dimension splits.
                left, right = (
                    matrix._java_matrix_wrapper._java_model
                    for matrix in (tall_matrix.transpose(), tall_matrix)
                )
                total += (
                    BlockMatrix(left.multiply(right, n_tasks), self._width, self._width)
                    .toLocalMatrix()
                    .toArray()
                )
        return total

    def times(
        self,
        factor: np.ndarray,
        name: str,
        stage_fn: Callable[[DataFrame], DataFrame] = stage,
    ) -> DataFrame:
        """Return the remaining columns plus each vector times `factor` in column `name`, staged by `stage_fn`."""
        with session_defaults(self._blocks.sparkSession, _BLOCK_CONF):
            return stage_fn(self._product(factor, name))

    def _product(self, factor: np.ndarray, name: str) -> DataFrame:
        """Reshape the column of blocks into a square grid and multiply it by a block-diagonal matrix of `factor`."""
        sc, (_, width) = self._blocks.sparkSession.sparkContext, factor.shape
        factor_block = DenseMatrix(self._width, width, factor.ravel("F"))
        product_dfs = []
        for panel_df, n_blocks, n_tasks in self._panels():
            grid_size = math.ceil(math.sqrt(n_blocks))
            grid_matrix = _to_block_matrix(
                panel_df, self._height, self._width, grid_size, grid_size
            )
            diagonal_rdd = sc.range(grid_size, numSlices=n_tasks).map(
                lambda i: ((i, i), factor_block)
            )
            product = grid_matrix.multiply(
                BlockMatrix(
                    diagonal_rdd,
                    self._width,
                    width,
                    grid_size * self._width,
                    grid_size * width,
                )
            )
            blocks_df = callMLlibFunc(
                "getMatrixBlocks", product._java_matrix_wrapper._java_model
            ).toDF("at", "matrix")
            numbered_df = blocks_df.select(
                expr(f"at._1 * {grid_size}L + at._2 AS number"),
                unwrap_udt("matrix")["values"],
            )
            product_dfs.append(
                numbered_df.toDF("number", "values").join(
                    panel_df.select("number", "others"), "number"
                )
            )
        schema = StructType(list(self._others)).add(name, ArrayType(DoubleType()))
        return union_all(product_dfs).mapInArrow(
            partial(_unpack_blocks, name=name, width=width), schema
        )

    def _panels(self) -> Iterator[tuple[DataFrame, int, int]]:
        """Yield each panel's blocks, renumbered from zero, with the block count and the number of tasks to use."""
        parallelism = self._blocks.sparkSession.sparkContext.defaultParallelism
        for start in range(0, self._n_blocks, self._panel_blocks):
            n_blocks = min(self._panel_blocks, self._n_blocks - start)
            task_filter = col("task").between(
                start // self._positions, (start + n_blocks) // self._positions
            )
            panel_df = self._blocks.where(task_filter).withColumn(
                "number", col("number") - start
            )
            n_tasks = max(
                math.ceil(n_blocks / _BLOCKS_PER_TASK), min(n_blocks, parallelism)
            )
            yield panel_df.where(
                col("number").between(0, n_blocks - 1)
            ), n_blocks, n_tasks


def center_and_pad(vectors: pa.Array, mean: np.ndarray, height: int) -> np.ndarray:
    """Zero-pad `vectors` to the length of `mean`, subtract `mean`, and append zero rows up to `height` rows."""
    values, offsets = flatten_lists(vectors)
    block = np.zeros((height, len(mean)))
    block[: len(vectors)][
        np.arange(len(mean)) < np.diff(offsets)[:, None]
    ] = values.to_numpy()
    block[: len(vectors)] -= mean
    return block


def _to_block_matrix(
    blocks_df: DataFrame, height: int, width: int, n_row_blocks: int, n_col_blocks: int
) -> BlockMatrix:
    """Arrange numbered blocks in row-major order. Using a DataFrame instead of an RDD avoids a Python round trip."""
    indexed_df = blocks_df.selectExpr(
        f"struct(number DIV {n_col_blocks}, number % {n_col_blocks})", "matrix"
    )
    java_matrix = callMLlibFunc(
        "createBlockMatrix",
        indexed_df,
        height,
        width,
        n_row_blocks * height,
        n_col_blocks * width,
    )
    return BlockMatrix(java_matrix, height, width)


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        stop = combined.num_rows // rows * rows
        yield from (combined.slice(start, rows) for start in range(0, stop, rows))
        remainder = [combined.slice(stop)]
    yield from (batch for batch in remainder if batch.num_rows)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    column: str,
    mean: np.ndarray,
    height: int,
    layout: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for position, batch in enumerate(_rebatch(batches, height)):
        block = center_and_pad(batch[column], mean, height)
        other_columns = batch.drop_columns(column)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, other_columns.schema) as writer:
            writer.write_batch(other_columns)
        dense_matrix = {
            "type": 1,
            "numRows": height,
            "numCols": len(mean),
            "values": block.ravel("F"),
            "isTransposed": False,
        }
        packed_row = (
            TaskContext.get().partitionId(),
            position,
            sink.getvalue().to_pybytes(),
            dense_matrix,
        )
        yield pa.record_batch([[value] for value in packed_row], schema=layout)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], name: str, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values, serialized_columns in zip(batch["values"], batch["others"]):
            other_columns = pa.ipc.open_stream(
                serialized_columns.as_buffer()
            ).read_next_batch()
            product = (
                values.values.to_numpy().reshape(width, -1).T[: other_columns.num_rows]
            )
            yield other_columns.append_column(
                name,
                unflatten_lists(
                    product.ravel(), np.arange(other_columns.num_rows + 1) * width
                ),
            )
