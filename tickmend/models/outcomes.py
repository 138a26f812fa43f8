"""Predict each entrant's outcome probabilities from pre-event features: its quoted rate, its form and the field size.

No feature uses a result, so earlier results affect the scores of later events only through training.
"""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.models.store import ModelRun, build_training_set, with_features
from tickmend.operators.frames import look_up
from tickmend.plans.features import compute_standing
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse

WIN_SCORES = Table(
    "win_probabilities",
    "entity_id bigint, event_id bigint, win_probability double, feed_day date",
    ["entity_id"],
)
OUTCOME_SCORES = Table(
    "outcome_probabilities",
    "entity_id bigint, event_id bigint, p_win double, p_top_three double, p_no_result double, feed_day date",
    ["entity_id"],
)

# `edge` is the log ratio of the quoted share to an equal share, and `field` is ln(field size / 10).
FEATURES = (
    "edge",
    "edge * edge",
    "field",
    "field * field",
    "edge * field",
    "form",
    "int(edge IS NULL)",
)

# Class labels: 0 = won, 1 = second or third, 2 = any other place, 3 = no result.
_OUTCOME_CLASS_SQL = """CASE WHEN result_order = 1 THEN 0 WHEN result_order IN (2, 3) THEN 1
    WHEN coalesce(result_order, 0) = 0 THEN 3 ELSE 2 END"""
_OUTCOME_CLASSES = {"p_win": (0,), "p_top_three": (0, 1), "p_no_result": (3,)}


def prepare_entrants(entries: DataFrame, settings: Settings) -> DataFrame:
    """Filter the output of `compute_standing` to active entries and add the class label and feature inputs."""
    return entries.filter("is_active").selectExpr(
        "* EXCEPT (results, category_results)",
        f"feed_day < DATE'{settings.train_before}' AS is_past",
        f"{_OUTCOME_CLASS_SQL} AS class",
        "ln(0.99 * quoted_share * n_quoted + 0.01) AS edge",
        "ln(n_active / 10) AS field",
        "tanh((peer_mean - mean_place) / 5) AS form",
    )


def prepare_staged_entrants(
    roster: DataFrame, schedule: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Prepare and stage the entrants of known events, keeping the training and scoring columns and `extra_columns`."""
    columns = [
        "entity_id",
        "event_id",
        "feed_day",
        "is_past",
        "n_active",
        "n_winners",
        "class",
        *extra_columns,
    ]
    return stage(
        prepare_entrants(compute_standing(roster, schedule, settings), settings).select(
            *columns, "edge", "field", "form"
        )
    )


def _fit(entrants: DataFrame, label: str, n_classes: int, run: ModelRun) -> Model:
    train_df = build_training_set(
        entrants.filter("is_past AND n_winners > 0"), FEATURES, label, n_classes
    )
    return run.fit(LogisticRegression(regParam=0.003, tol=1e-5), train_df)


def _with_class_probabilities(entrants: DataFrame, model: Model) -> DataFrame:
    """Add the predicted class probabilities as the array column `p`."""
    scored_df = model.transform(with_features(entrants, FEATURES))
    return scored_df.select(
        *entrants.columns, vector_to_array("probability").alias("p")
    )


def fit_win_model(entrants: DataFrame, run: ModelRun) -> Model:
    """Fit the win model on the entrants of decided past events and return the saved model."""
    return _fit(entrants, "class = 0", 2, run)


def with_win_probability(entrants: DataFrame, model: Model) -> DataFrame:
    """Add a positive `win_probability`, normalised to sum to one per event. Requires all entrants of each event."""
    scored_df = _with_class_probabilities(entrants, model).withColumn(
        "chance", expr("greatest(p[1], 1e-9)")
    )
    event_totals = scored_df.groupBy("event_id").agg(expr("sum(chance) AS total"))
    return look_up(scored_df, event_totals, "event_id").selectExpr(
        *entrants.columns, "chance / total AS win_probability"
    )


def report_loss(scored_df: DataFrame, run: ModelRun) -> None:
    """Record the log loss on scored events with a single winner, alongside a uniform-probability baseline."""
    run.report(
        scored_df.filter("class = 0 AND n_winners = 1"),
        log_loss=("-ln(win_probability)", "ln(n_active)"),
    )


def predict_win_probabilities(
    roster: DataFrame, schedule: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Train the win model and write each held-out entrant's win probability."""
    run = ModelRun("win_probability", warehouse)
    entrants = prepare_staged_entrants(roster, schedule, settings)
    scored_df = stage(
        with_win_probability(
            entrants.filter("NOT is_past"), fit_win_model(entrants, run)
        )
    )
    warehouse.replace_all(WIN_SCORES, scored_df)
    report_loss(scored_df, run)
    return warehouse.read(WIN_SCORES).drop("feed_day")


def predict_outcome_probabilities(
    roster: DataFrame, schedule: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Train the outcome model and write each held-out entrant's win, top-three and no-result probabilities.

    All three are sums of class probabilities from one multiclass model, so they are mutually consistent.
    """
    run = ModelRun("member_outcomes", warehouse)
    entrants = prepare_staged_entrants(roster, schedule, settings)
    sum_exprs = {
        name: " + ".join(f"p[{index}]" for index in classes)
        for name, classes in _OUTCOME_CLASSES.items()
    }
    class_probs_df = _with_class_probabilities(
        entrants.filter("NOT is_past"), _fit(entrants, "class", 4, run)
    )
    scored_df = class_probs_df.selectExpr(
        "*", *(f"least({sum_exprs[name]}, 1D) AS {name}" for name in sum_exprs)
    )
    warehouse.replace_all(OUTCOME_SCORES, scored_df)
    saved_scores = warehouse.read(OUTCOME_SCORES).drop("feed_day")

    label_exprs = {
        name: f"int(class IN ({', '.join(map(str, classes))}))"
        for name, classes in _OUTCOME_CLASSES.items()
    }
    train_df = entrants.filter("is_past AND n_winners > 0")
    base_rates = train_df.selectExpr(
        *(f"coalesce(avg({label}), 0) AS {name}" for name, label in label_exprs.items())
    ).first()
    error_exprs = {
        f"squared_error_{name}": (
            f"pow({name} - {label}, 2)",
            f"pow({base_rates[name]}D - {label}, 2)",
        )
        for name, label in label_exprs.items()
    }
    run.report(
        saved_scores.join(entrants.filter("n_winners > 0"), "entity_id"), **error_exprs
    )
    return saved_scores
