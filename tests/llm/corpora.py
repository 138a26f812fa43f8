"""Helpers for building and reading small test corpora."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "é😀 \x00 ß\r\n", "﻿word"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start end data doc lines removed n_removed line_hash site bucket home spans kind term score label".split()
CONFLICTING_COLUMNS += [
    "_route",
    "_match",
    "row",
    "count",
    "size",
    "copies",
    "weight",
    "path",
    "depth",
    "meta.url",
    "a`b",
]


def random_words(rng, count, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def prose(rng, count, vocab_size=5000):
    return " ".join(random_words(rng, count, vocab_size))


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from `rows`, with extra columns that test operators for column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
