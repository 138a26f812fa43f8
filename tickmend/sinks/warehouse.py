"""A directory of plain Parquet tables with declared schemas and idempotent writes.

Each table has one writer at a time. Spark's commit protocol hides the files of failed or retried tasks,
and every write here produces the same table when rerun after an interruption. Existing rows that a write carries over
are backed up until it completes, so even a failure during Spark's commit cannot lose them.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmend.operators.frames import look_up, empty_dataframe
from tickmend.session import path_exists, make_scratch_path, session_defaults, stage
from tickmend.sinks import folders, redo

logger = logging.getLogger(__name__)

# Partition column derived from `event_id`. Events that are live at the same time have adjacent ids, so updating
# them touches few partitions, each with a bounded number of events. Negative ids are assumed to be hashes
# and share four partitions.
EVENT_BUCKET_COLUMN = "event_bucket"
_EVENT_BUCKET_SQL = "shiftright(event_id, IF(event_id < 0, 61, 16))"
# Maximum number of partitions or events to list in an IN filter for partition pruning and predicate pushdown.
_MAX_NAMED_PARTITIONS = 10_000
_MAX_NAMED_EVENTS = 200
_SMALL_FILE_BYTES = 4 * 2**20
_LARGE_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


@dataclass(frozen=True)
class Table:
    """A table definition: its DDL schema, the `key` that identifies and sorts its rows, and its partition columns."""

    name: str
    ddl: str
    key: Sequence[str]
    partition_by: Sequence[str] = ("feed_day",)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def stored_schema(self) -> StructType:
        """The schema including the derived partition column, if any."""
        bucket_ddl = (
            f", {EVENT_BUCKET_COLUMN} bigint"
            if EVENT_BUCKET_COLUMN in self.partition_by
            else ""
        )
        return StructType.fromDDL(self.ddl + bucket_ddl)

    def check(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df`. Raises before any write if one is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise TypeError(
                f"Rows do not fit table {self.name}: {'; '.join(mismatches)}."
            )
        return df.selectExpr(*self.schema.names)

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if the table uses it and `df` has `event_id`."""
        needs_bucket = (
            EVENT_BUCKET_COLUMN in self.partition_by and "event_id" in df.columns
        )
        return (
            df.withColumn(EVENT_BUCKET_COLUMN, expr(_EVENT_BUCKET_SQL))
            if needs_bucket
            else df
        )

    def blank_file(self) -> bytes:
        """Return the bytes of a zero-row Parquet file for an empty partition."""
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        pq.write_table(
            to_arrow_schema(data_schema).empty_table(), sink := pa.BufferOutputStream()
        )
        return sink.getvalue().to_pybytes()

    def partitions(self, df: DataFrame) -> DataFrame:
        """Return the distinct values of the partition columns that are in `df` or can be derived from it."""
        bucketed_df = self.with_levels(df)
        return bucketed_df.select(
            *(column for column in self.partition_by if column in bucketed_df.columns)
        ).distinct()


class Warehouse:
    """Reads and writes the tables under `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or make_scratch_path(spark, "output")
        if not root:
            logger.info("No output folder is set; writing to %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return path_exists(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents, or return an empty DataFrame if it does not exist."""
        return self._scan(table).selectExpr(*table.schema.names)

    def read_folders(self, table: Table, partition_dirs: Sequence[str]) -> DataFrame:
        """Read `partition_dirs` of a table partitioned only by a derived column, without listing other directories."""
        paths = [f"{self.path(table.name)}/{name}" for name in partition_dirs]
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, table.schema)
        )

    def read_partitions(self, table: Table, scope: DataFrame) -> DataFrame:
        """Read the partitions in which `scope` has rows. The rest are pruned unless there are too many to filter on."""
        stored_df = self._scan(table)
        partitions_df = table.partitions(scope)
        if partitions_df.columns and self.holds(table):
            partition_values = partitions_df.take(_MAX_NAMED_PARTITIONS + 1)
            can_prune = len(partition_values) <= _MAX_NAMED_PARTITIONS
            for column in partitions_df.columns if can_prune else ():
                stored_df = stored_df.where(
                    col(column).isin({row[column] for row in partition_values})
                )
            if partitions_df.columns[1:] or not can_prune:
                stored_df = look_up(
                    stored_df, partitions_df, partitions_df.columns, "left_semi"
                )
        return stored_df.selectExpr(*table.schema.names)

    def read_rows(self, table: Table, scope: DataFrame) -> DataFrame:
        """Read the stored rows that match `scope`, using all of its columns as the join key."""
        stored_df = self.read_partitions(table, scope)
        if "event_id" in scope.columns and self.holds(table):
            event_ids = [
                event_id
                for (event_id,) in scope.select("event_id")
                .distinct()
                .take(_MAX_NAMED_EVENTS + 1)
            ]
            stored_df = (
                stored_df.where(col("event_id").isin(event_ids))
                if len(event_ids) <= _MAX_NAMED_EVENTS
                else stored_df
            )
        return look_up(stored_df, scope.distinct(), scope.columns, "left_semi")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without deduplicating. The caller must ensure that its rows are new."""
        self.recover(table)
        self._save(table, table.with_levels(table.check(df)), replace=False)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key does not already exist in their partition. Key comparison is null-safe."""
        self.recover(table)
        if self.holds(table):
            df = stage(table.check(df))
            key = struct(*table.key).alias("_key")
            df = df.select("*", key).join(
                self.read_partitions(table, df).select(key), "_key", "left_anti"
            )
        self.append(table, df)

    def replace_partitions(
        self, table: Table, df: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any other partition in `scope`."""
        self.recover(table)
        df = table.check(df)
        if scope is not None and self.holds(table):
            df = stage(df)
            self._vacate(table, self.read_partitions(table, scope), df)
        self._save(table, table.with_levels(df), replace=True)

    def replace_all(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.replace_partitions(table, df, scope=df.select())

    def replace_all_arranged(self, table: Table, df: DataFrame) -> None:
        """Like `replace_all`, but skips the shuffle because `df` is already partitioned and sorted for writing.

        If the table exists, `df` is scanned twice.
        """
        self.recover(table)
        df = table.with_levels(table.check(df))
        if self.holds(table):
            self._vacate(table, self.read(table), df)
        folders.save(
            df, self.path(table.name), "parquet", table.partition_by, replace=True
        )

    def replace_rows(self, table: Table, df: DataFrame, scope: DataFrame) -> None:
        """Replace the stored rows that match `scope` on all its columns with `df`, whichever partition they are in.

        If nothing matches, `df` is just appended. Otherwise the partitions that gain or lose a row are rewritten.
        `scope` is scanned more than once.
        """
        self.recover(table)
        if (
            not self.holds(table)
            or (
                matched_partitions := stage(
                    table.partitions(self.read_rows(table, scope))
                )
            ).isEmpty()
        ):
            self.append(table, df)
            return
        df = stage(table.check(df))
        affected_df = self.read_partitions(
            table, stage(matched_partitions.unionByName(table.partitions(df)))
        )
        self.rewrite(
            table,
            df.unionByName(
                look_up(affected_df, scope.distinct(), scope.columns, "left_anti")
            ),
            matched_partitions,
        )

    def rewrite(
        self, table: Table, df: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Like `replace_partitions`, for rows read from the table itself. Call `recover` before reading them."""
        with redo.safety_copy(
            table.with_levels(table.check(df)), self._copies(table)
        ) as backup_df:
            if scope is not None:
                self._vacate(table, scope, backup_df)
            self._save(table, backup_df, replace=True)

    def recover(self, table: Table) -> None:
        """Complete an interrupted `rewrite`. Only the table's writer may call this; all other writes call it first."""
        for backup_df in redo.iter_pending_writes(
            self.spark, self._copies(table), table.stored_schema
        ):
            logger.warning("Completing a stopped write of %s", table.name)
            self._save(table, backup_df, replace=True)

    def compact(self, table: Table) -> None:
        """Compact partitions that have multiple files with a small average size, leaving the data unchanged.

        Larger partitions need more files to trigger compaction, so the work per appended file stays bounded.
        """
        self.recover(table)
        if not self.holds(table):
            return
        file_sizes = folders.list_file_sizes(self.spark, self.path(table.name))
        if not set(table.partition_by) <= set(file_sizes.columns):
            return
        is_fragmented = expr(
            f"count(*) > 1 AND avg(length) < {_SMALL_FILE_BYTES} AS is_scattered"
        )
        fragmented_partitions = stage(
            file_sizes.groupBy(*table.partition_by)
            .agg(is_fragmented)
            .where("is_scattered")
        )
        if not fragmented_partitions.isEmpty():
            with session_defaults(self.spark, _LARGE_FILES_CONF):
                self.rewrite(table, self.read_partitions(table, fragmented_partitions))

    def _copies(self, table: Table) -> str:
        return self.path(f"safety_copies/{table.name}")

    def _scan(self, table: Table) -> DataFrame:
        return folders.load(
            self.spark, self.path(table.name), "parquet", table.stored_schema
        )

    def _vacate(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Truncate the partitions that are in `old_df` but not in `new_df`."""
        stale_partitions = table.partitions(old_df).subtract(table.partitions(new_df))
        folders.truncate_partitions(
            stale_partitions, self.path(table.name), table.blank_file()
        )

    def _save(self, table: Table, df: DataFrame, replace: bool) -> None:
        folders.save_sorted(
            df, self.path(table.name), "parquet", table.partition_by, table.key, replace
        )
