"""Storage for trained models and their holdout metrics. Every training run saves a new version."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tickmend.sinks.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Evaluation metrics on held-out events, for both the model and a naive baseline.
REPORTS = Table(
    "model_reports",
    "model_name string, version string, metric string, n_rows bigint, value double, baseline double",
    ["version", "metric"],
    partition_by=["model_name"],
)


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the SQL expressions in `features` into a vector column.

    Nulls are imputed with 0, so each expression must be defined such that 0 is neutral.
    """
    features_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def build_training_set(
    df: DataFrame, features: Sequence[str], label: str, num_prior_labels: int = 1
) -> DataFrame:
    """Return the labelled training rows, plus one all-zero feature row for each label in `range(num_prior_labels)`.

    The extra rows smooth the fit and keep it well defined when the training data is empty or lacks a class.
    """
    prior_df = with_features(
        df.sparkSession.range(0, num_prior_labels, 1, 1), ["0"] * len(features)
    )
    labelled_df = with_features(df, features).selectExpr(
        "features", f"double({label}) AS label"
    )
    return labelled_df.union(prior_df.selectExpr("features", "double(id)"))


class ModelRun:
    """A training run that saves the artifacts and metrics for one version of a named model."""

    def __init__(self, name: str, warehouse: Warehouse):
        self.name = name
        self.warehouse = warehouse
        self.version = uuid.uuid4().hex

    def path(self, artifact: str) -> str:
        return self.warehouse.path(f"models/{self.name}/{self.version}/{artifact}")

    def saved(self, model: Model, artifact: str = "model") -> Model:
        """Save and reload the model, so that scoring uses exactly what was persisted."""
        model.write().save(self.path(artifact))
        logger.info("Saved %s", self.path(artifact))
        return type(model).load(self.path(artifact))

    def fit(
        self, estimator: Estimator, training_df: DataFrame, artifact: str = "model"
    ) -> Model:
        return self.saved(estimator.fit(training_df), artifact)

    def report(self, holdout_df: DataFrame, **metrics: tuple[str, str]) -> None:
        """Record the mean of each metric, given as a (model, baseline) pair of SQL expressions."""
        stack_args = ", ".join(
            f"'{name}', double({pair[0]}), double({pair[1]})"
            for name, pair in metrics.items()
        )
        report_df = (
            holdout_df.selectExpr(
                f"stack({len(metrics)}, {stack_args}) AS (metric, value, baseline)"
            )
            .groupBy(
                lit(self.name).alias("model_name"),
                lit(self.version).alias("version"),
                "metric",
            )
            .agg(
                expr("count(*) AS n_rows"),
                expr("avg(value) AS value"),
                expr("avg(baseline) AS baseline"),
            )
        )
        self.warehouse.append(REPORTS, report_df)
