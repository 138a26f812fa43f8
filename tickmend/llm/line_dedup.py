"""Remove boilerplate lines, defined as lines that occur on many distinct sites.

Counting distinct sites rather than occurrences preserves content that is only repeated within one site. Each line
hash gets a HyperLogLog sketch of its sites. Sketches have a bounded size and are merged during aggregation, so a line
that appears on every page costs one row per task. Exact counts are computed only for lines whose estimate is within
the error margin of the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickmend.llm.frames import broadcast_join_if_small, staged_result
from tickmend.operators.frames import compute_once, look_up
from tickmend.session import stage

_WHITESPACE = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 8,
    precision: int = 10,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines that occur on at least `min_sites` distinct sites from the `text` of `docs`.

    Lines are split on `\\n` and compared with surrounding whitespace trimmed. With `keep_first`, each such line is
    kept in the document with the smallest id, so that text mirrored by many sites is not lost entirely. Sketches
    have `2 ** precision` registers.

    Adds or overwrites the `n_lines` and `n_removed` columns; other columns pass through. Blank lines are always
    kept. A null text stays null and has zero lines; a text with all its lines removed becomes empty. A null site
    does not count as a site, but its documents are still cleaned. Duplicate rows get the same result, rows with a
    null `doc_id` are dropped, and empty input yields empty output.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    removals = _find_lines_to_remove(docs, site, min_sites, precision, keep_first)
    rows = broadcast_join_if_small(
        docs.select("doc_id", struct("*").alias("doc")), removals, "doc_id", "left"
    )
    rows = compute_once(rows, lines=split("doc.text", "\n"))
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    columns = {name: col("doc")[name] for name in docs.columns} | {
        "text": expr(
            f"IF(removed IS NULL, doc.text, array_join({retained_lines}, '\\n'))"
        ),
        "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
        "n_removed": expr("bigint(coalesce(array_size(removed), 0))"),
    }
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one row per non-blank line with `doc_id`, `site`, `line_no` and a 128-bit `line_hash`."""
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = docs.select(
        "doc_id", col(site).cast("string").alias("site"), numbered_lines
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    return lines.filter(trimmed != "").select(
        "doc_id", "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Find the lines in the output of `hash_lines` that occur on at least `min_sites` distinct sites.

    Returns `line_hash`, `first_doc_id`, `n_sites` and `is_exact`.
    """
    # Sketches ignore empty strings, so hash the site first.
    sketch = hll_sketch_agg(when(col("site").isNotNull(), xxhash64("site")), precision)
    estimates = lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id"),
        hll_sketch_estimate(sketch).alias("n_sites"),
    )
    margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    candidates = stage(estimates.filter(col("n_sites") >= min_sites - margin))
    is_above_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        look_up(lines, candidates.filter(~is_above_margin), "line_hash")
        .groupBy("line_hash", "first_doc_id")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return exact_counts.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


@staged_result
def _find_lines_to_remove(
    docs: DataFrame, site: str, min_sites: int, precision: int, keep_first: bool
) -> DataFrame:
    """Return the line numbers to remove per document, omitting documents with none."""
    lines = stage(hash_lines(docs, site))
    boilerplate = look_up(
        lines, find_boilerplate_lines(lines, min_sites, precision), "line_hash"
    )
    if keep_first:
        boilerplate = boilerplate.filter("doc_id > first_doc_id")
    return boilerplate.groupBy("doc_id").agg(collect_set("line_no").alias("removed"))
