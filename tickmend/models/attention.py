"""Attention model that learns which events in a subject's full history best predict its next result.

Results are scored from 1 (won) down to 0 (last, or no result). The next score is predicted as
`intercept + slope * sum(attention * earlier score)`, where attention is a softmax over an earlier event's age
bucket and traits. Events with the same bucket and traits form a *cell* and get equal attention, so a history of
any length reduces to a count and a sum per cell, both computed as differences of running sums. Training uses
Gauss-Newton: each iteration is one distributed pass that aggregates a small matrix.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickmend.functions.feed import is_active
from tickmend.models.store import ModelRun
from tickmend.operators.frames import look_up
from tickmend.operators.series import (
    SkewSplit,
    run_with_skew_handling,
    sum_strictly_before,
)
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exclusive lower bound of each age bucket, in days. The last bucket has no upper bound.
AGE_BUCKET_DAYS = (0, 7, 14, 28, 56)
TRAITS = ("same_category", "same_location", "large_field")
PARAMETERS = [
    "intercept",
    "slope",
    *TRAITS,
    *(f"over_{days}_days" for days in AGE_BUCKET_DAYS[1:]),
]
WEIGHTS = Table(
    "attention_weights",
    "version string, parameter string, weight double",
    ["parameter"],
    ["version"],
)
ATTENTION = Table(
    "history_attention",
    """subject_name string, event_id bigint, feed_day date, over_days int, same_category boolean, same_location boolean,
    large_field boolean, n_events bigint, mean_score double, attention double, expected_score double""",
    ["event_id", "subject_name", "over_days", *TRAITS],
)

_LARGE_FIELD_THRESHOLD = 11
# Each cell's traits and age bucket, and the design matrix that maps cells to attention parameters.
_CELLS = np.array(list(product((0, 1), (0, 1), range(len(AGE_BUCKET_DAYS)), (0, 1))))[
    :, [0, 1, 3, 2]
]
_DESIGN_MATRIX = np.column_stack(
    [_CELLS[:, :3], _CELLS[:, 3:] == np.arange(1, len(AGE_BUCKET_DAYS))]
).astype(float)
# With no training data, the model predicts the unweighted mean of earlier scores, shrunk halfway towards 0.5.
_PRIOR = np.array([0.25, 0.5, *[0.0] * _DESIGN_MATRIX.shape[1]])
_RIDGE_PENALTY = 1.0
_TOLERANCE = 0.01
_MAX_ITERATIONS = 200


def _build_histories(roster: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each subject appearance that has earlier decided events, with running `sums` for `_compute_cell_totals`.

    The sums cover four scopes: all of the subject's events, and those with the same category, location, or both. Each
    scope is evaluated as of the appearance's start time and as of the boundary of every older age bucket.
    """
    entrants = roster.filter(is_active())
    event_stats = entrants.groupBy("event_id").agg(
        expr("count(*) AS n_entrants"), expr("bool_or(result_order <=> 1) AS decided")
    )
    score = "CASE WHEN decided THEN coalesce(greatest(1 - (place - 1) / greatest(n_entrants - 1, 1), 0), 0) END"
    # Fall back to the event ID so that a null trait matches no other event.
    category, location = (
        f"coalesce('=' || {trait}, string(event_id))"
        for trait in ("category_code", "location_name")
    )
    scopes = (
        f"array(('', ''), ('', {location}), ({category}, ''), ({category}, {location}))"
    )
    as_of_points = stage(
        entrants.filter("subject_name != ''")
        .groupBy("subject_name", "event_id")
        .agg(expr("min(result_order) FILTER (WHERE result_order > 0) AS place"))
        .transform(
            look_up,
            schedule.filter("start_time IS NOT NULL").join(event_stats, "event_id"),
            "event_id",
        )
        .selectExpr(
            "*", f"{score} AS score", f"posexplode({scopes}) AS (scope_no, scope)"
        )
        .selectExpr(
            "*",
            f"explode(array{AGE_BUCKET_DAYS}) AS days",
            f"int(n_entrants >= {_LARGE_FIELD_THRESHOLD}) AS large",
        )
        .selectExpr(
            "*",
            "start_time - days * INTERVAL 1 DAY AS at",
            "int(days = 0 AND decided) AS n",
        )
        .selectExpr(
            "subject_name",
            "event_id",
            "feed_day",
            "score",
            "scope_no",
            "scope",
            "days",
            "at",
            "n",
            "large",
        )
    )
    terms = (
        "n",
        "n * coalesce(score, 0)",
        "n * large",
        "n * large * coalesce(score, 0)",
    )
    running_sums = {
        f"sum_{index}": sum_strictly_before(f"double({term})")
        for index, term in enumerate(terms)
    }

    def with_running_sums(df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        return skew_split.series(["subject_name", "scope"], "at").scan(df, running_sums)

    sorted_sums = f"sort_array(collect_list(struct(scope_no, days, array({', '.join(running_sums)}) AS sums)))"
    return (
        run_with_skew_handling(as_of_points, ["subject_name"], with_running_sums)
        .groupBy("subject_name", "event_id", "feed_day", "score")
        .agg(expr(f"flatten({sorted_sums}.sums) AS sums"))
        .filter("sums[0] > 0")
    )


def _compute_cell_totals(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and score sum of earlier events for each appearance (row) and cell (column)."""
    sums = (
        batch["sums"].flatten().to_numpy().reshape(-1, 2, 2, len(AGE_BUCKET_DAYS), 2, 2)
    )
    for axis in range(1, 5):
        sums = -np.diff(sums, axis=axis, append=0)
    return tuple(sums.reshape(batch.num_rows, len(_CELLS), 2).transpose(2, 0, 1))


def _compute_attention(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the softmax attention given to a single event in each cell."""
    exp_logits = np.exp(_DESIGN_MATRIX @ weights[2:])
    return exp_logits / (counts @ exp_logits)[:, None]


def _compute_gram_matrix(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of M'M, where M is the Jacobian of the predictions augmented with a residual column."""
    gram = np.zeros((weights.size + 1, weights.size + 1))
    for batch in batches:
        counts, score_sums = _compute_cell_totals(batch)
        attention = _compute_attention(counts, weights)
        weighted_mean = (attention * score_sums).sum(axis=1)
        mean_gradient = (
            attention * (score_sums - counts * weighted_mean[:, None])
        ) @ _DESIGN_MATRIX
        residuals = batch["score"].to_numpy() - weights[0] - weights[1] * weighted_mean
        augmented = np.column_stack(
            [
                np.ones(batch.num_rows),
                weighted_mean,
                weights[1] * mean_gradient,
                residuals,
            ]
        )
        gram += augmented.T @ augmented
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _fit(train_df: DataFrame) -> np.ndarray:
    """Minimise the ridge-penalised squared error with Gauss-Newton, halving any step that increases the loss."""
    weights = _PRIOR
    step = np.zeros_like(_PRIOR)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights + step
        gram = np.zeros((weights.size + 1, weights.size + 1))
        partial_sums = train_df.mapInArrow(
            partial(_compute_gram_matrix, weights=candidate),
            "cell bigint, value double",
        )
        for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
            gram.flat[flat_index] = value
        loss = gram[-1, -1] + _RIDGE_PENALTY * ((candidate - _PRIOR) ** 2).sum()
        if loss <= best_loss:
            weights, best_loss = candidate, loss
            hessian = gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(weights.size)
            step = np.linalg.solve(
                hessian, gram[:-1, -1] - _RIDGE_PENALTY * (weights - _PRIOR)
            )
            step /= max(1.0, np.abs(step).max())
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The attention weights have not converged after {_MAX_ITERATIONS} passes."
    )


def _explain_predictions(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one `ATTENTION` row per appearance and non-empty cell, plus the actual and baseline scores."""
    for batch in batches:
        counts, score_sums = _compute_cell_totals(batch)
        attention = _compute_attention(counts, weights)
        row_idx, cell_idx = non_empty = np.nonzero(counts)
        columns = {
            **{
                name: batch[name].take(row_idx)
                for name in ("subject_name", "event_id", "feed_day")
            },
            "over_days": np.array(AGE_BUCKET_DAYS, np.int32)[_CELLS[cell_idx, 3]],
            **{
                trait: _CELLS[cell_idx, index] == 1
                for index, trait in enumerate(TRAITS)
            },
            "n_events": counts[non_empty].astype(np.int64),
            "mean_score": np.clip(score_sums[non_empty] / counts[non_empty], 0, 1),
            "attention": (attention * counts)[non_empty],
            "expected_score": (
                weights[0] + weights[1] * (attention * score_sums).sum(axis=1)
            )[row_idx],
            "score": batch["score"].take(row_idx),
            "plain_mean": (score_sums.sum(axis=1) / counts.sum(axis=1))[row_idx],
        }
        yield pa.record_batch(columns)


def train_attention(
    roster: DataFrame, schedule: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Fit and save the trait and age weights, then write per-cell attention for each held-out appearance."""
    run = ModelRun("history_attention", warehouse)
    histories = stage(_build_histories(roster, schedule))
    is_train = col("feed_day") < settings.train_before
    fitted_weights = _fit(histories.filter(is_train).select("score", "sums").dropna())
    weights = warehouse.spark.createDataFrame(
        pa.table({"parameter": PARAMETERS, "weight": fitted_weights})
    )
    warehouse.append(WEIGHTS, weights.withColumn("version", lit(run.version)))

    saved_weights = dict(
        warehouse.read(WEIGHTS)
        .filter(col("version") == run.version)
        .drop("version")
        .collect()
    )
    explain = partial(
        _explain_predictions,
        weights=np.array([saved_weights[name] for name in PARAMETERS]),
    )
    attention_df = stage(
        histories.filter(~is_train).mapInArrow(
            explain, f"{ATTENTION.ddl}, score double, plain_mean double"
        )
    )
    held_out = attention_df.filter("score IS NOT NULL").dropDuplicates(
        ["subject_name", "event_id"]
    )
    run.report(
        held_out,
        squared_error=("pow(expected_score - score, 2)", "pow(plain_mean - score, 2)"),
    )
    warehouse.replace_all(ATTENTION, attention_df)
    return warehouse.read(ATTENTION).drop("feed_day")
