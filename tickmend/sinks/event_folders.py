"""Append files to many small partitions, such as one per event, on a mounted file system.

On such file systems Hadoop spawns a process per directory, file and checksum unless its native library is installed,
and Spark's commit then moves the directories sequentially. Instead, tasks here write their sorted rows to hidden
files, and a second job commits the files of successful attempts by renaming them. Existing files are never modified
or deleted.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_csv, to_json

from tickmend.session import resolve_hadoop_path, short_lived_stages, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match Spark's encoding of partition values in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path for `path`, or None if it is not on the local file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_partition_files(
    rows: DataFrame,
    root: str,
    file_format: str,
    partition_cols: Sequence[str],
    options: Mapping,
) -> None:
    """Write `rows` as Parquet, JSON or CSV with a header, using Spark's partition directory layout.

    `rows` must already be sorted by `partition_cols` within each task.
    """
    spark = rows.sparkSession
    data_cols = [name for name in rows.columns if name not in partition_cols]
    output_cols, header = [rows[name] for name in data_cols], b""
    if file_format != "parquet":
        serialize = to_csv if file_format == "csv" else to_json
        output_cols = [
            concat(serialize(struct(*output_cols), options), lit("\n"))
            .cast("binary")
            .alias("line")
        ]
        header = f"{','.join(data_cols)}\n".encode() if file_format == "csv" else b""
    max_rows = options.get("maxRecordsPerFile") or sys.maxsize

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_paths = []
        for (directory, file_index), chunks in groupby(
            _split_batches_by_file(batches, partition_cols, max_rows),
            lambda chunk: chunk[:2],
        ):
            directory = os.path.join(root, directory)
            file_name = f"part-{file_index:05}-{uuid.uuid4().hex}.{file_format}"
            os.makedirs(directory, exist_ok=True)
            _write_file(
                os.path.join(directory, f".{file_name}"),
                file_format,
                header,
                (chunk for *_, chunk in chunks),
            )
            written_paths.append(os.path.join(directory, file_name))
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    os.makedirs(root, exist_ok=True)
    output_rows = rows.select(
        *(col(name).cast("string") for name in partition_cols), *output_cols
    )
    with short_lived_stages(spark):
        files = stage(output_rows.mapInArrow(write_batches, "path string"))
        files.mapInArrow(_commit_files, files.schema).write.format("noop").mode(
            "append"
        ).save(root)


def _format_partition_dir(level: str, value: str | None) -> str:
    return f"{level}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or _HIVE_DEFAULT_PARTITION)}"


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str], max_rows: int
) -> Iterator[tuple]:
    """Split batches at file boundaries, yielding (partition directory, file index, data columns) for each chunk."""
    current_dir, n_rows = None, 0
    for batch in batches:
        data = batch.drop_columns(list(partition_cols))
        run_ends = {
            end
            for name in partition_cols
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            directory = os.path.join(
                *(
                    _format_partition_dir(name, batch[name][start].as_py())
                    for name in partition_cols
                )
            )
            if directory != current_dir:
                current_dir, n_rows = directory, 0
            while start < end:
                size = min(end - start, max_rows - n_rows % max_rows)
                yield directory, n_rows // max_rows, data.slice(start, size)
                start, n_rows = start + size, n_rows + size


def _write_file(
    path: str, file_format: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> None:
    with open(path, "xb") as file:
        if file_format == "parquet":
            first_batch = next(batches)
            with pq.ParquetWriter(
                file, first_batch.schema, store_schema=False
            ) as writer:
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
        else:
            file.write(header)
            for batch in batches:
                file.writelines(batch["line"].to_pylist())


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename each hidden file to its final name, skipping files committed by an earlier task attempt."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            if not os.path.exists(path):
                directory, file_name = os.path.split(path)
                os.rename(os.path.join(directory, f".{file_name}"), path)
        yield batch
