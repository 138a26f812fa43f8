"""Mix sources to target weights by systematic sampling, using only built-in functions.

Every document of a source has the same expected number of copies: the source's target divided by its size. The
cumulative sum of these expectations is shifted by one random offset per source, and a document is emitted once for
each integer that its interval crosses. Its copy count is therefore its expected count, rounded down or up. Documents
are ordered by size, so the rounding errors cancel and a source misses its target by less than its longest document.

The cumulative sums are computed over range partitions of bounded size, so no task holds a whole source, and in exact
arithmetic, so the result depends only on the rows and the seed.

Only `doc_id`, `source` and `text` are read. Size is the number of words, split on ASCII whitespace; a null text has
size zero. Null is treated as a regular source. Duplicate rows count as separate documents, rows with a null `doc_id`
are dropped, and empty input yields an empty mix.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    md5,
    regexp_count,
    struct,
    when,
)

from tickmend.llm.frames import staged_result, text_or_empty
from tickmend.operators.frames import look_up
from tickmend.operators.series import (
    SkewSplit,
    Series,
    run_with_skew_handling,
    sum_before,
)
from tickmend.session import stage

# Fixed-point scale for expected copy counts.
_UNIT = 10**12
# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_SQL = "struct(source) AS origin"


@staged_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document: `doc_id`, `source`, `size`, its source's `source_size` and `target`, and `copies`.

    A budget of `volume` times the total size is allocated to the sources in proportion to `weights` (`source`,
    `weight`). Each target is capped at `max_repeats` times its source's size, and the excess is redistributed to the
    other sources. A source without words or without a finite, positive weight gets a target of zero. Multiple weights
    for the same source are summed.
    """
    doc_sizes = stage(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", expr(_SOURCE_KEY_SQL), _word_count().alias("size")
        )
    )
    sources = stage(_compute_source_targets(doc_sizes, weights, volume, max_repeats))
    expected_expr = f"CAST(coalesce(round(try_divide(target, source_size) * {_UNIT}), 0) AS decimal(20)) AS expected"
    seeded_hash = (
        f"bigint(conv(left(md5(concat_ws(':', '{seed}', origin.source)), 15), 16, 10))"
    )
    rows = look_up(
        doc_sizes,
        sources.selectExpr("*", expected_expr, f"{seeded_hash} % {_UNIT} AS offset"),
        "origin",
    )
    cumulative = _range_partitioned_series(docs, "origin", "size", "doc_id").scan(
        rows, {"before": sum_before("expected")}
    )
    copies_expr = (
        f"(offset + before + expected) DIV {_UNIT} - (offset + before) DIV {_UNIT}"
    )
    return cumulative.selectExpr(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"{copies_expr} AS copies",
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, run_copies: int = 4096
) -> DataFrame:
    """Replicate each row of `docs` according to the copy counts from `plan_mix`.

    The plan cannot distinguish rows with the same `doc_id`, `source` and size, so their copies are distributed evenly
    across their texts. Rows that also have the same text are deduplicated to one representative, which is replicated
    in chunks of `run_copies` to spread the work across tasks.
    """

    def distribute_copies(text_counts: DataFrame, skew_split: SkewSplit) -> DataFrame:
        cumulative = skew_split.series(["key"], "digest").scan(
            text_counts, {"before": sum_before("count")}
        )
        copies_expr = (
            "(before + count) * total DIV n_rows - before * total DIV n_rows AS copies"
        )
        return cumulative.selectExpr("key", "digest", copies_expr).filter("copies > 0")

    key = struct("doc_id", "source", "size").alias("key")
    digest = md5(text_or_empty()).alias("digest")
    planned_totals = plan.groupBy(key).agg(
        expr("CAST(sum(copies) AS decimal(18)) AS total"), expr("count(*) AS n_rows")
    )
    sized_docs = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "source",
        _word_count().alias("size"),
        digest,
    )
    keyed_docs = sized_docs.select(key, "digest", "row")
    text_counts = stage(
        look_up(
            keyed_docs.groupBy("key", "digest").count(),
            planned_totals.filter("total > 0"),
            "key",
        )
    )
    sampled_docs = keyed_docs.dropDuplicates(["key", "digest"]).join(
        stage(run_with_skew_handling(text_counts, ["key"], distribute_copies)),
        ["key", "digest"],
    )
    return _replicate_rows(sampled_docs.select("row", "copies"), run_copies).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources in code point order, null last, as `source` and `weight`."""
    sources = docs.filter("doc_id IS NOT NULL").select("source").distinct()
    with_sort_key = sources.selectExpr(
        "source", "0 AS list", "struct(source IS NULL AS is_null, source) AS place"
    )
    ranked = _range_partitioned_series(docs, "list", "place").scan(
        with_sort_key, {"rank": sum_before("1")}
    )
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_partitioned_series(df: DataFrame, key: str, *order: str) -> Series:
    return Series([key], order, slices=_get_shuffle_partitions(df))


def _replicate_rows(df: DataFrame, run_copies: int) -> DataFrame:
    """Repeat each `row` `copies` times. Only rows with more than `run_copies` copies are chunked and shuffled."""
    chunked_rows = (
        df.filter(col("copies") > run_copies)
        .selectExpr("*", f"explode(sequence(0L, copies - 1, {run_copies}L)) AS made")
        .repartition(_get_shuffle_partitions(df), "row.doc_id", "made")
        .selectExpr("row", f"least(copies - made, {run_copies}) AS copies")
    )
    single_chunk_rows = df.filter(col("copies") <= run_copies)
    return (
        single_chunk_rows.unionByName(chunked_rows)
        .selectExpr("row", "explode(sequence(1L, copies))")
        .select("row")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_repeats: float
) -> DataFrame:
    """Return each `origin` with its `source_size` and `target`: its weight times a common level, up to its cap.

    The level is found by water-filling: it rises as the excess of the capped sources is redistributed, until no more
    sources reach their cap. Each iteration at least halves either that excess or the total weight of the uncapped
    sources, so few iterations are needed regardless of the number of sources.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('infinity')")
    source_weights = valid_weights.groupBy(expr(_SOURCE_KEY_SQL)).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    weight = expr("double(coalesce(weight, 0))")
    cap = col("source_size") * float(max_repeats)
    sources = stage(
        source_sizes.withColumns(
            {"weight": weight, "most": when(col("weight") > 0, cap).otherwise(0.0)}
        )
    )
    level, next_level = -1.0, 0.0
    while level < next_level < math.inf:
        level = next_level
        is_capped = col("weight") * level >= col("most")
        remaining_budget = float(volume) * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        next_level = sources.select(
            coalesce(
                remaining_budget / F.sum(when(~is_capped, col("weight"))), lit(math.inf)
            )
        ).first()[0]
    return sources.select(
        "origin", "source_size", least(col("weight") * level, "most").alias("target")
    )
