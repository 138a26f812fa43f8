"""Redo log for writes that overwrite a table with its own rows.

Spark overwrites a partition by deleting its directory and then moving the new one into place. A crash between those
steps loses any rows that exist nowhere else. To prevent this, rows are first written to a redo directory, which is
marked ready and then deleted once the partitions are committed. The table's next writer replays any write whose redo
directory is still marked ready.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmend.session import list_child_names, resolve_hadoop_path, path_exists

_READY, _REDONE = "_READY", "_REDONE"


@contextmanager
def safety_copy(rows: DataFrame, root: str) -> Iterator[DataFrame]:
    """Write `rows` to a new redo directory under `root` and yield a scan of it. The copy is kept if the block fails."""
    spark = rows.sparkSession
    redo_dir = f"{root}/{uuid.uuid4().hex}"
    rows.write.parquet(redo_dir)
    file_system, marker = resolve_hadoop_path(spark, f"{redo_dir}/{_READY}")
    file_system.create(marker).close()
    yield spark.read.schema(rows.schema).parquet(redo_dir)
    file_system.delete(marker, False)
    file_system.delete(marker.getParent(), True)


def iter_pending_writes(
    spark: SparkSession, root: str, schema: StructType
) -> Iterator[DataFrame]:
    """Yield the redo copies left under `root` by interrupted writes. Each is marked redone when iteration resumes."""
    for name in list_child_names(spark, root):
        redo_dir = f"{root}/{name}"
        if path_exists(spark, f"{redo_dir}/{_READY}") and not path_exists(
            spark, f"{redo_dir}/{_REDONE}"
        ):
            yield spark.read.schema(schema).parquet(redo_dir)
            file_system, marker = resolve_hadoop_path(spark, f"{redo_dir}/{_REDONE}")
            file_system.create(marker).close()
