"""Alerts on the stream of log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmend.plans import logs
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse
from tickmend.sources.tables import InputTables
from tickmend.streaming.runner import run

_WINDOW_KEY = ["log_stage", "window_start"]
_COUNT_COLUMNS = ["n_lines", "n_errors", "n_critical"]
_WINDOW_DDL = f"feed_day date, log_stage string, window_start timestamp_ntz, {' bigint, '.join(_COUNT_COLUMNS)} bigint"
# Incrementing counts is not idempotent, so each window stores the id of the last micro-batch applied to it.
LOG_WINDOWS_TABLE = Table(
    "log_windows", f"{_WINDOW_DDL}, last_batch bigint", _WINDOW_KEY
)
LOG_ALERTS_TABLE = Table("log_alerts", _WINDOW_DDL, _WINDOW_KEY)


def update_alerts(
    inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Incrementally update the log counts per stage and window, and return the windows that trigger an alert."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = logs.count_by_window(batch_df, settings.alert_window_s)
        counts_df = stage(
            counts_df.selectExpr(
                "*", "date(window_start) AS feed_day", f"{batch_id}L AS last_batch"
            )
        )
        warehouse.recover(LOG_WINDOWS_TABLE)
        stored_df = warehouse.read_partitions(LOG_WINDOWS_TABLE, counts_df)
        new_counts_df = counts_df.join(
            stored_df, [*_WINDOW_KEY, "last_batch"], "left_anti"
        )
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        grouped_by_window = stored_df.unionByName(new_counts_df).groupBy(
            "feed_day", *_WINDOW_KEY
        )
        totals_df = stage(
            grouped_by_window.agg(*sum_exprs, F.max("last_batch").alias("last_batch"))
        )
        warehouse.rewrite(LOG_WINDOWS_TABLE, totals_df)
        warehouse.replace_partitions(
            LOG_ALERTS_TABLE,
            totals_df.filter(f"n_errors >= {settings.alert_errors} OR n_critical > 0"),
        )

    run(
        inputs.stream("log_lines"),
        LOG_ALERTS_TABLE.name,
        process_batch,
        warehouse,
        settings,
    )
    return warehouse.read(LOG_ALERTS_TABLE).drop("feed_day")
