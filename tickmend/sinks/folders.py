"""Read and write Hive-style partitioned datasets, with one directory level per partition column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickmend.operators.frames import empty_dataframe
from tickmend.session import path_exists, session_defaults
from tickmend.sinks import event_folders

# Partition column of range-partitioned tables.
KEY_RANGE_COLUMN = "from_key"
# Opening a small file costs more than writing it, so keep writes to many partitions parallel even with little data.
_MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Partition columns that produce one directory per event.
_EVENT_PARTITION_COLUMNS = {"num_event", "event_id", "file_name"}


def save(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_cols: Sequence[str],
    replace: bool,
    **options: object,
) -> None:
    """Write `rows` without repartitioning. Use dynamic partition overwrite if `replace` is set, otherwise append."""
    if replace and not partition_cols:
        raise ValueError("Only partitions are ever replaced, never a whole data set.")
    writer = rows.write.format(file_format).options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.mode("overwrite" if replace else "append").partitionBy(*partition_cols).save(
        path
    )


def save_sorted(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_cols: Sequence[str],
    order: Sequence[str],
    replace: bool,
    **options: object,
) -> None:
    """Like `save`, but write a few evenly sized files, sorted so that file statistics enable data skipping.

    Days and key ranges have high cardinality, so rows are rebalanced by partition and only large partitions are split.
    Other partition columns (roles, feeds, a single batch) have so few values that every task may write to all of them.
    Per-event partitions on a mounted file system are written by `event_folders` when there is nothing to overwrite.
    """
    rebalance_cols = (
        partition_cols if {"feed_day", KEY_RANGE_COLUMN} & set(partition_cols) else ()
    )
    sorted_rows = rows.hint("rebalance", *rebalance_cols).sortWithinPartitions(
        *dict.fromkeys([*partition_cols, *order])
    )
    spark = rows.sparkSession
    is_event_append = _EVENT_PARTITION_COLUMNS & set(partition_cols) and not (
        replace and path_exists(spark, path)
    )
    with session_defaults(spark, _MANY_PARTITIONS_CONF if rebalance_cols else {}):
        if is_event_append and (
            local_root := event_folders.resolve_local_path(spark, path)
        ):
            event_folders.write_partition_files(
                sorted_rows, local_root, file_format, partition_cols, options
            )
        else:
            save(sorted_rows, path, file_format, partition_cols, replace, **options)


def truncate_partitions(partitions: DataFrame, path: str, empty_file: bytes) -> None:
    """Overwrite each partition listed in `partitions` with `empty_file`, the bytes of a zero-row file, in one job.

    The rows of `partitions` must be distinct. Spark writes no file for an empty partition, so the bytes are passed
    through the text writer as a single line.
    """
    spark = partitions.sparkSession
    partition_cols = partitions.columns
    lines = partitions.withColumn("line", lit(empty_file[:-1]).cast("string"))
    options = {"lineSep": empty_file[-1:].decode(), "compression": "none"}
    save(
        lines.repartition(spark.sparkContext.defaultParallelism),
        path,
        "text",
        partition_cols,
        replace=True,
        **options,
    )


def load(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    **options: object,
) -> DataFrame:
    """Read the dataset at `path`, or return an empty DataFrame if the path does not exist."""
    if not path_exists(spark, path):
        return empty_dataframe(spark, schema)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with session_defaults(spark, listing_conf):
        return (
            spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(path)
            .select(*schema.names)
        )


def list_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return the `length` of each file under `path`, with any discovered partition columns. No file is opened."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .drop("path", "modificationTime", "content")
    )
