import math
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import md5
from random import Random

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from tickmend.llm import queries
from tickmend.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"
PLAN_SCHEMA = "doc_id long, source string, size long, copies long"


def reference_targets(sizes, weights, volume, max_repeats):
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(volume) * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: cap
            for source in uncapped
            if targets[source] > (cap := max_repeats * sizes[source])
        }
        if not capped:
            break
        targets, remaining, uncapped = (
            targets | capped,
            remaining - sum(capped.values()),
            uncapped - capped.keys(),
        )
    return targets


def reference_mix(rows, weights, volume, max_repeats, seed):
    by_source = defaultdict(list)
    for doc_id, source, text in rows:
        by_source[source].append((len((text or "").encode().split()), doc_id))
    sizes = {
        source: sum(size for size, _ in docs) for source, docs in by_source.items()
    }
    for source, target in reference_targets(
        sizes, weights, volume, max_repeats
    ).items():
        salted_seed = str(seed) if source is None else f"{seed}:{source}"
        position = Fraction(int(md5(salted_seed.encode()).hexdigest()[:15], 16), 10**12)
        for size, doc_id in sorted(by_source[source]):
            previous = position
            position = position + Fraction(target) / (sizes[source] or 1)
            yield doc_id, source, size, sizes[source], float(target), math.floor(
                position
            ) - math.floor(previous)


@pytest.mark.parametrize(("volume", "seed"), [(0.25, 0), (1.5, 1), (9, 2)])
def test_mix_matches_reference_systematic_sampling(spark, no_broadcasts, volume, seed):
    rng = Random(seed)
    sources = rng.choices(
        ["hot", "b", "c", "é", "", None, "unweighted"], [30, 9, 5, 3, 1, 4, 1], k=900
    )
    rows = [
        (i, source, prose(rng, int(rng.expovariate(0.05))))
        for i, source in enumerate(sources)
    ]
    rows += [*rows[:20], (900, "hot", prose(rng, 50_000)), (901, "blank", None)]
    rows += [(i, "b", text) for i, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    weights = {
        "hot": 2,
        "b": 1,
        "c": 3,
        "é": 1,
        "": 5,
        None: 1,
        "blank": 9,
        "absent": 9,
    }
    docs_df = create_documents_df(spark, [*rows, (None, "b", "lost")], DOCS)
    plan_df = plan_mix(
        docs_df,
        spark.createDataFrame([(s, float(w)) for s, w in weights.items()], WEIGHTS),
        volume,
        2,
        seed,
    )
    expected = list(reference_mix(rows, weights, volume, 2, seed))
    assert_rows_equal(plan_df, expected)
    source_stats = plan_df.groupBy("source", "target").agg({"size": "max"}).collect()
    for source, target, max_size in source_stats:
        assert (
            abs(sum(row[2] * row[5] for row in expected if row[1] == source) - target)
            <= max_size
        )
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row[0] for row in expected for _ in range(row[5])
    )


@pytest.mark.parametrize("key_rows", [1000, 5])
def test_keeps_texts_with_duplicate_ids_and_spreads_copies_across_partitions(
    spark, max_key_rows, key_rows
):
    rows = [(1, None, f"text {i}") for i in range(20)] + [(2, None, "the same")] * 600
    plan_df = spark.createDataFrame(
        [(row[0], None, 2, 1 + i % 2) for i, row in enumerate(rows)], PLAN_SCHEMA
    )
    max_key_rows(key_rows)
    mixed_df = apply_mix_plan(
        create_documents_df(spark, rows, DOCS), plan_df, run_copies=16
    )
    mixed_rows = mixed_df.selectExpr("text", "spark_partition_id() AS task").collect()
    copies = Counter(row.text for row in mixed_rows)
    assert (
        copies.pop("the same") == 900 and sorted(copies.values()) == [1] * 10 + [2] * 10
    )
    assert max(Counter(row.task for row in mixed_rows).values()) < 300


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [(1, source, "") for source in (None, "😀", "￿", "a", "B", "", "a")],
        DOCS,
    )
    expected = [("", 3.0), ("B", 1.0), ("a", 2.0), ("￿", 3.0), ("😀", 1.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(docs_df, (3, 1, 2)), expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    docs_df = create_documents_df(spark, rows, DOCS)
    assert_rows_equal(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])),
        [(1, "a", 0, 0, 0.0, 0)] * len(rows),
    )


def test_sample_corpus_mix_matches_sql_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_matches_sql(
        queries.source_mix(spark, sample_dir), connection, queries.SOURCE_MIX_SQL
    )
    assert plans and not any("Python" in plan or "Arrow" in plan for plan in plans)
