"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. Every stage except the last returns the columns of `docs`.

Every stage processes the full text, treats null text as empty and returns an empty DataFrame for empty input. Extra
columns pass through unchanged regardless of their names, and nulls in them do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tickmend.llm.decontamination import drop_contaminated
from tickmend.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tickmend.llm.line_dedup import remove_boilerplate
from tickmend.llm.packing import pack_documents
from tickmend.llm.quality import quality_score
from tickmend.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    fit_quality_network,
    read_table,
    get_tokenizer_file,
)
from tickmend.session import repartition_small_scan, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Each row is scored on its text alone, even if it is empty."""
    return repartition_small_scan(docs).filter(
        quality_score(fit_quality_network(docs, sf_dir)) >= MIN_QUALITY
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each cross-site boilerplate line from all but its first document, and drop documents left blank.

    `n_chars` is recomputed. Texts that were already empty or null are kept, duplicate rows are cleaned identically,
    and rows with a null id are dropped.
    """
    nested_df = docs.select(
        "doc_id", "source", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned_df = remove_boilerplate(nested_df, keep_first=True).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using five-word shingles and 80% Jaccard similarity.

    Texts with no words never match and are all kept. Duplicate rows are reduced to one, and rows with a null id are
    dropped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including their duplicates, and rows with a null id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into sequences of 2,048 tokens.

    Every row is packed, including duplicates. An empty text produces only the end-of-document token.
    """
    return pack_documents(docs, get_tokenizer_file(), END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
