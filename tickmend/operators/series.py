"""Skew-aware processing of ordered series of unbounded length.

A window function processes a whole series in one task. That is the cheapest plan for typical series, but it
does not scale to one that holds a third of the table. `run_with_skew_handling` therefore counts the rows per
key and runs the same job on up to two splits:

* unskewed keys are shuffled once by key, after which all their windows and aggregates are partition-local;
* skewed keys are range-partitioned into slices. Each slice is reduced to a summary, a window over the
  summaries gives each slice the aggregates of the slices before and after it, and the slices finish in parallel.

Both paths produce identical results. Key and order columns must not be null.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tickmend.operators.frames import look_up, inner_join_lookup
from tickmend.session import stage

logger = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"

# Session config for the maximum number of rows a key can have before it is treated as skewed and sliced.
MAX_KEY_ROWS_CONF = "spark.tickmend.maxKeyRows"
# If it is unset, the limit is the number of input rows per core, clamped to these bounds.
_KEY_ROW_BOUNDS = (100_000, 2_000_000)
_SLICES_PER_LIMIT = 4
_MAX_BROADCAST_KEYS = 10_000
# Session config for the target number of rows that one task sorts or aggregates, and its default.
TASK_ROWS_CONF = "spark.tickmend.taskRows"
_DEFAULT_TASK_ROWS = 2_000_000


class RunningAggregate(NamedTuple):
    """SQL templates for an aggregate over the rows preceding or following each row."""

    value: str
    windowed: str
    summary: str
    merged: str = "coalesce({inside}, {outside})"


_PRECEDING_ROWS_WINDOW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def sum_before(value: str) -> RunningAggregate:
    """Return the sum of `value` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        f"coalesce(sum({{value}}) {_PRECEDING_ROWS_WINDOW}, 0)",
        "sum({value})",
        "{outside} + {inside}",
    )


def sum_strictly_before(value: str) -> RunningAggregate:
    """Like `sum_before`, but exclude rows that tie with the current row in the sort order. `value` must not be null."""
    inclusive_sum = (
        "sum({value}) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    tied_sum = "sum({value}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    return sum_before(value)._replace(windowed=f"({inclusive_sum} - {tied_sum})")


def max_before(value: str) -> RunningAggregate:
    """Return the maximum of `value` over the preceding rows."""
    return RunningAggregate(
        value,
        f"max({{value}}) {_PRECEDING_ROWS_WINDOW}",
        "max({value})",
        "greatest({inside}, {outside})",
    )


def last_before(value: str) -> RunningAggregate:
    """Return the last non-null `value` in the preceding rows."""
    summary = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(value, "lag({value}) IGNORE NULLS OVER ({window})", summary)


def first_after(value: str) -> RunningAggregate:
    """Return the first non-null `value` in the following rows."""
    summary = "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "lead({value}) IGNORE NULLS OVER ({window})", summary
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys`, in ascending `order`. A nonzero `slices` is the total slice count for all series."""

    keys: Sequence[str]
    order: Sequence[str]
    slices: int = 0

    def cut(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID by range partitioning. Rows that tie in `order` get the same ID.

        Range bounds come from sampling, so the IDs are materialised before anything depends on them.
        """
        if not self.slices:
            return df
        partitioned_df = df.repartitionByRange(self.slices, *self.keys, *self.order)
        return stage(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))

    def scan(self, df: DataFrame, *passes: dict[str, RunningAggregate]) -> DataFrame:
        """Add the running aggregates of each pass as columns. A pass may reference columns added by earlier passes."""
        df = self.cut(df)
        for aggregates in passes:
            df = (
                self._scan_slices(df, aggregates)
                if self.slices
                else self._scan_whole(df, aggregates)
            )
        return df.drop(SLICE_COLUMN) if self.slices else df

    def _scan_whole(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        window = _window_spec_sql(self.keys, self.order)
        exprs = (
            f"{agg.windowed.format(value=agg.value, window=window)} AS {name}"
            for name, agg in aggregates.items()
        )
        return df.selectExpr("*", *exprs)

    def _scan_slices(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_keys = [*self.keys, SLICE_COLUMN]
        order = f"struct({', '.join(self.order)})"
        summary_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, agg in aggregates.items():
            local_expr = agg.windowed.format(
                value=agg.value, window=_window_spec_sql(slice_keys, self.order)
            )
            summary_exprs.append(
                F.expr(f"{agg.summary.format(value=agg.value, order=order)} AS {name}")
            )
            carry_exprs.append(
                f"{agg.windowed.format(value=name, window=_window_spec_sql(self.keys, [SLICE_COLUMN]))} AS {name}"
            )
            result_exprs.append(
                f"{agg.merged.format(inside=local_expr, outside=name)} AS {name}"
            )
        carries_df = (
            df.groupBy(*slice_keys)
            .agg(*summary_exprs)
            .selectExpr(*slice_keys, *carry_exprs)
        )
        return inner_join_lookup(df, carries_df, slice_keys).selectExpr(
            *df.columns, *result_exprs
        )


@dataclass(frozen=True)
class SkewSplit:
    """One split of a job's input: either the unskewed keys, or the `n_keys` skewed `long_keys` in `slices` slices.

    Unskewed keys are hash-partitioned into `tasks` partitions. If `tasks` is 0, Spark chooses the number.
    """

    keys: Sequence[str]
    long_keys: DataFrame | None = None
    n_keys: int = 0
    slices: int = 0
    tasks: int = 0

    def series(self, keys: Sequence[str], *order: str) -> Series:
        """Create a `Series` for this split. `keys` must include the split's keys."""
        return Series(keys, order, self.slices)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition unskewed data by key so that downstream operations need no further shuffle."""
        if self.slices:
            return df
        return (
            df.repartition(self.tasks, *self.keys)
            if self.tasks
            else df.repartition(*self.keys)
        )

    def scatter(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition skewed data by key and `columns`, so aggregates on them run locally in slice-sized partitions."""
        return df.repartition(self.slices, *self.keys, *columns) if self.slices else df

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join a lookup with one row per key: locally for unskewed keys, and without putting a skewed key in one task."""
        if not self.slices:
            return inner_join_lookup(df, lookup_df, self.keys)
        return self.join_long(
            df, self.join_long(lookup_df, self.long_keys, "left_semi"), "inner"
        )

    def join_long(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join a lookup with at most one row per skewed key, broadcasting it if the key count is small enough."""
        return look_up(
            df,
            broadcast(lookup_df) if self.n_keys <= _MAX_BROADCAST_KEYS else lookup_df,
            self.keys,
            how,
        )

    def totals(
        self, df: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add SQL aggregates per group of `keys`, which must include the split's keys and may contain nulls."""
        key_list = ", ".join(keys)
        if not self.slices:
            window_exprs = (
                f"{expr} OVER (PARTITION BY {key_list}) AS {name}"
                for name, expr in aggregates.items()
            )
            return df.selectExpr("*", *window_exprs)
        keyed_df = df.selectExpr("*", f"struct({key_list}) AS _group")
        totals_df = keyed_df.groupBy("_group").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
        )
        return look_up(keyed_df, totals_df, "_group").drop("_group")


def _get_key_row_limit(spark: SparkSession, total_rows: int) -> int:
    min_limit, max_limit = _KEY_ROW_BOUNDS
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return int(
        spark.conf.get(MAX_KEY_ROWS_CONF, None)
        or min(max(rows_per_core, min_limit), max_limit)
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps the average task within `TASK_ROWS_CONF` rows.

    Spark sizes shuffle tasks by compressed bytes and never adds tasks, so it bounds neither their rows nor memory.
    """
    cores = spark.sparkContext.defaultParallelism
    task_rows = int(spark.conf.get(TASK_ROWS_CONF, None) or _DEFAULT_TASK_ROWS)
    return cores * max(math.ceil(n_rows / (cores * task_rows)), 1)


def _unskewed_split(spark: SparkSession, keys: Sequence[str], n_rows: int) -> SkewSplit:
    n_tasks = estimate_num_tasks(spark, n_rows)
    return SkewSplit(
        keys, tasks=n_tasks if n_tasks > spark.sparkContext.defaultParallelism else 0
    )


def run_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    job: Callable[[DataFrame, SkewSplit], DataFrame],
    weight: str = "1",
) -> DataFrame:
    """Run `job` so that no task receives all rows of a skewed key. `job` must process each key independently.

    `df` is scanned more than once, the first time only for its keys; stage it if it is expensive to compute.
    `weight` is a SQL expression for the number of rows that each input row represents.
    """
    keys = list(keys)
    key_counts = df.groupBy(*keys).agg(F.expr(f"sum({weight}) AS count"))
    max_key_rows, total_rows = key_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    limit = _get_key_row_limit(df.sparkSession, total_rows)
    if max_key_rows <= limit:
        unskewed = _unskewed_split(df.sparkSession, keys, total_rows)
        return job(unskewed.gather(df), unskewed)

    skewed_counts = stage(key_counts.filter(col("count") > limit))
    n_keys, n_rows = skewed_counts.selectExpr("count(*)", "sum(count)").first()
    unskewed = _unskewed_split(df.sparkSession, keys, total_rows - n_rows)
    skewed = SkewSplit(
        keys,
        skewed_counts.select(*keys),
        n_keys,
        math.ceil(_SLICES_PER_LIMIT * n_rows / limit),
    )
    logger.info(
        "Slicing %d values of %s with %d rows in all into %d slices",
        n_keys,
        keys,
        n_rows,
        skewed.slices,
    )
    unskewed_df, skewed_df = (
        skewed.join_long(df, skewed.long_keys, how)
        for how in ("left_anti", "left_semi")
    )
    return job(unskewed.gather(unskewed_df), unskewed).unionByName(
        job(skewed_df, skewed)
    )
