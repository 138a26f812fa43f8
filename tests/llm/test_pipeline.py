from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)
from tickmend.session import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, input_dir, rows, labels, benchmark_items):
    create_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_each_stage_drops_only_expected_documents(
    spark, tokenizer_file, tmp_path, request, joins
):
    request.getfixturevalue(joins)
    rng = Random(0)
    benchmark_text = prose(rng, 30)
    clean = {i: prose(rng, 200) for i in range(39)} | {39: prose(rng, 200_000)}
    # Synthetic, deliberately corrupted text.
    corrupted = {i: prose(rng, 50).replace(" ", "$$ ") for i in range(40, 60)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 70))
    texts = (
        clean | corrupted | edge_cases | {i: f"{clean[i]}\nw1 w2 w3" for i in range(10)}
    )
    texts |= {
        60: "w1 w2 w3",
        61: clean[20],
        62: clean[21] + " w7",
        63: clean[5],
        64: f"{prose(rng, 99)} {benchmark_text}",
    }
    rows = [
        (i, text, None, f"site {i}" if i < 70 else None, len(text or ""))
        for i, text in texts.items()
    ]
    labels = [(i, int(i not in corrupted)) for i in texts]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        [*rows, rows[30], (None, clean[0], None, None, None)],
        labels,
        [(0, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = docs_df.columns
    remaining_ids = {*texts, None}
    dropped_ids = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, input_dir))
        assert docs_df.columns == columns
        output_rows = docs_df.collect()
        assert {
            row[column] for row in output_rows for column in CONFLICTING_COLUMNS
        } == {"extra"}
        dropped_ids[stage_name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= dropped_ids[stage_name]
    assert list(dropped_ids.values()) == [
        set(corrupted),
        {60, None},
        {61, 62, 63},
        {64},
    ]
    assert sorted(row[:2] for row in output_rows) == sorted(
        (clean | edge_cases | {0: texts[0]}).items()
    )
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, input_dir).collect()
    } == remaining_ids


def test_drops_documents_with_int_ids_without_broadcast_joins(
    spark, no_broadcasts, tmp_path
):
    rng = Random(0)
    text = prose(rng, 50)
    benchmark_text = prose(rng, 30)
    docs_df = create_documents_df(
        spark, [(1, text), (2, text), (3, benchmark_text)], "doc_id int, text string"
    )
    input_dir = write_input_tables(spark, tmp_path, [], [], [(0, benchmark_text)])
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs_df, input_dir)
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_benchmark_leaks(
            spark, deduplicated_df, input_dir
        ).collect()
    ] == [1]


def test_empty_input_returns_no_sequences(spark, tokenizer_file, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
