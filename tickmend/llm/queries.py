"""Queries that run the operators with production parameters on a directory with one `<name>.parquet` per table.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tickmend.llm import neighbours, pii
from tickmend.llm.decontamination import flag_contaminated
from tickmend.llm.frames import use_small_batches
from tickmend.llm.html_text import extract_main_text
from tickmend.llm.jaccard_join import SimilarityConfig, near_duplicate_groups
from tickmend.llm.language_id import fit_language_models, identify_languages
from tickmend.llm.line_dedup import remove_boilerplate
from tickmend.llm.mixing import assign_cyclic_weights, plan_mix
from tickmend.llm.packing import pack_documents
from tickmend.llm.quality import ByteConvNet, fit_quality, quality_score
from tickmend.llm.substring_dedup import remove_repeats
from tickmend.session import repartition_small_scan

MIN_QUALITY = 0.7
END_OF_DOCUMENT = 1

# DuckDB SQL equivalent of `source_mix`. The water-filling level is the maximum remaining budget per unit of weight,
# taken over each possible set of sources that reach their cap first.
SOURCE_MIX_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT *, (2 * sum(source_size) OVER rest - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC)),
targets AS (
    SELECT source, source_size, least(weight * max(level) OVER (), 2 * source_size) AS target,
           ('0x' || left(md5(concat_ws(':', '0', source)), 15))::BIGINT % 1000000000000 AS start
    FROM levels),
stretches AS (
    SELECT *, coalesce(round(target / nullif(source_size, 0) * 1e12), 0)::HUGEINT AS expected,
           start + sum(expected) OVER (PARTITION BY sized.source ORDER BY size, doc_id ROWS UNBOUNDED PRECEDING) AS stop
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source)
SELECT doc_id, size, source_size, target,
       (size * (stop // 1000000000000 - (stop - expected) // 1000000000000))::BIGINT AS taken
FROM stretches"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, configuring the session with small batches suited to long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def get_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def fit_quality_network(docs: DataFrame, data_dir: str) -> ByteConvNet:
    """Fit the classifier to the quality labels of the documents that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return fit_quality(docs, labels.selectExpr("doc_id", "quality AS label"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by eight or more sources, returning each document's text and removed line count."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    encoder = neighbours.fit_coder(vectors)
    index = neighbours.encode(vectors, encoder)
    return neighbours.nearest_neighbours(
        index, index.filter("vec_id % 50 = 0"), encoder, k=5
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    groups = near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `MIN_QUALITY`."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(fit_quality_network(docs, data_dir))
    scored = repartition_small_scan(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a hash of the remaining bytes."""
    return remove_repeats(
        repartition_small_scan(read_table(spark, data_dir, "documents")), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and return it with its length."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    extracted = pages.select("page_id", "url", extract_main_text().alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the documents that are not held out."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    predicted = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out()))
    )
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, pattern match counts and hash, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.sanitise(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "text",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, and identify the item."""
    return flag_contaminated(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment's position and a checksum of its token ids."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    segments = pack_documents(docs, get_tokenizer_file(tokenizer_dir), END_OF_DOCUMENT)
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix that is 150% of the corpus size.

    Source weights cycle through 3, 1, 2. No document is sampled more than twice.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), volume=1.5, max_repeats=2
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )
