import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df
from tickmend.llm.whitening import (
    BlockConfig,
    fit_and_whiten,
    fit_whitening,
    identity_error,
    unwhiten,
    whiten,
)

SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(vectors, components):
    """Return whitened vectors and explained variance ratios, using SVD to avoid forming a covariance matrix."""
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return (
        u[:, :components] * np.sqrt(len(vectors)),
        (singular_values**2 / (singular_values**2).sum())[:components],
    )


def assert_equal_up_to_sign(whitened_df, expected):
    actual = np.array(
        [row.embedding for row in whitened_df.orderBy("vec_id").collect()]
    )
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


@pytest.mark.parametrize(
    "blocking", [BlockConfig(), BlockConfig(block_values=100, panel_blocks=37)]
)
def test_whitening_matches_reference_with_large_offset(spark, no_broadcasts, blocking):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e7
    df = create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    whitening = fit_whitening(df, 5, blocking=blocking)
    whitened_df, (expected, explained) = whiten(
        df, whitening, blocking=blocking
    ), reference_whitening(vectors, 5)
    assert_equal_up_to_sign(whitened_df, expected)
    assert whitening.explained == pytest.approx(explained)
    assert identity_error(whitened_df) < 1e-9 < 1 < identity_error(df)


def test_fit_and_whiten_builds_row_blocks_once(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(300, 6)) * np.arange(1, 7) + 1e7
    df = create_documents_df(
        spark, [*enumerate(vectors.tolist()), (300, None)], SCHEMA
    ).withColumn("row", col("vec_id"))
    calls, original_rows = [], BlockConfig.rows
    monkeypatch.setattr(
        BlockConfig, "rows", lambda *args: calls.append(args) or original_rows(*args)
    )
    (whitening, whitened_df), (expected, explained) = fit_and_whiten(
        df, 4
    ), reference_whitening(vectors, 4)
    assert (len(calls), whitened_df.columns) == (1, df.columns)
    assert_equal_up_to_sign(whitened_df, expected)
    assert whitening.explained == pytest.approx(explained)
    assert identity_error(df) == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(6)).max()
    )


@pytest.mark.parametrize("components", [0, 2, 5])
def test_unwhiten_returns_best_low_rank_approximation_and_is_exact_at_full_rank(
    spark, components
):
    vectors = np.random.default_rng(2).normal(size=(90, 5)) * np.arange(1, 6) + 1e6
    df = create_documents_df(spark, enumerate(vectors.tolist()), SCHEMA)
    whitening, whitened_df = fit_and_whiten(df, components)
    restored_df = unwhiten(whitened_df, whitening)
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    residual = (u * singular_values)[:, components:] @ vt[components:]
    assert restored_df.columns == df.columns
    np.testing.assert_allclose(
        [row.embedding for row in sorted(restored_df.collect())],
        vectors - residual,
        rtol=0,
        atol=1e-7,
    )


def test_handles_invalid_vectors_duplicates_and_extra_columns(spark):
    valid = [[1.0, 2.0, 5.0, 0.0], [3.0, 1.0, 5.0], [3.0, 1.0, 5.0], [0.0, 7.0, 5.0]]
    invalid = [None, [1.0, None], [float("nan")] * 9, [float("-inf"), 1.0]]
    extra_columns = dict.fromkeys(
        ["meta.url", "row", "vector", "number", "others"], col("vec_id")
    )
    df = create_documents_df(
        spark, zip([None, 1, 1, 2, 3, 4, 5, 6], valid + invalid), SCHEMA
    ).withColumns(extra_columns)
    whitening = fit_whitening(df)
    whitened_df = whiten(df, whitening)
    assert whitened_df.columns == df.columns
    assert all(
        row["meta.url"] == row.vector == row.vec_id for row in whitened_df.collect()
    )
    assert_equal_up_to_sign(
        whitened_df,
        reference_whitening(np.array([vector[:3] for vector in valid]), 2)[0],
    )
    unseen_df = create_documents_df(spark, [(9, [1.75, 2.75, 0.0, 0.0, 8.0])], SCHEMA)
    assert whiten(unseen_df, whitening).first().embedding == pytest.approx([0, 0])
    assert whiten(df.limit(0), whitening).collect() == []


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_vectors_have_no_components(spark, vectors):
    df = create_documents_df(spark, enumerate(vectors), SCHEMA)
    for whitened_df in (whiten(df, fit_whitening(df)), fit_and_whiten(df)[1]):
        assert [row.embedding for row in whitened_df.collect()] == [[]] * len(vectors)
        assert identity_error(whitened_df) == 0
