"""Checksums for arbitrarily large sets of ids."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, lit, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

_RUN_BITS = 12
_BATCH_ROWS = 4096


def compute_id_digests(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Compute the hex `sha256` of each group's distinct integer ids, sorted ascending and joined by commas.

    Ids are bucketed into ranges of 4,096 values, which are sorted and serialized in parallel. SHA-256 itself is
    sequential, so a group's buckets are then streamed through one hash without holding them all in memory.
    """
    ids_csv = array_join(sort_array(collect_set(id_col)).cast("array<string>"), ",")
    buckets_df = df.groupBy(group_col, shiftright(id_col, _RUN_BITS).alias("run")).agg(
        ids_csv.cast("binary").alias("ids")
    )
    schema = df.select(group_col, lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[group_col].to_pylist(), batch["ids"].to_pylist())
        )
        for group_key, buckets in groupby(pairs, itemgetter(0)):
            digest = sha256(next(buckets)[1])
            for _, ids in buckets:
                digest.update(b"," + ids)
            yield group_key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        buckets_df.repartition(group_col)
        .sortWithinPartitions(group_col, "run")
        .mapInArrow(hash_partition, schema)
    )
