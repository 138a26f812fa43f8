"""Orchestrate the service's daily pipeline as a single job."""

import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickmend.jobs import live, loading, parties, storage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# One row per stage attempt.
RUN_LOG = Table(
    "run_log",
    "run_day date, stage_no int, stage_name string, outcome string, n_rows bigint, error string",
    ["stage_no"],
    partition_by=["run_day"],
)


class Stage(NamedTuple):
    """A pipeline stage: a job and the SQL aggregate over its result that counts the rows written."""

    name: str
    job: Callable[[SparkSession, str, Settings], DataFrame]
    n_rows: str = "count(*)"


STAGES = (
    Stage("party_history", parties.refresh_party_history),
    Stage("backfill", loading.backfill_days, "sum(n_events)"),
    Stage("event_lists", loading.build_event_lists),
    Stage("live_capture", live.live_capture),
    Stage(
        "compaction",
        storage.compact_daily_captures,
        "sum(n_rows) FILTER (WHERE column_name = 'collected_at')",
    ),
)


def daily_service_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the stages for `settings.today` in order and return the number of rows each one wrote.

    A failure is recorded in the run log and aborts the run. A rerun skips the stages already completed for that day.
    """
    warehouse = Warehouse(spark, settings.output)
    settings = replace(settings, output=warehouse.root, stream_interval=None)

    def read_completed_stages() -> DataFrame:
        return warehouse.read(RUN_LOG).filter(
            (col("run_day") == settings.today) & (col("outcome") == "done")
        )

    def append_run_log(*values: object) -> None:
        columns = (
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in zip(RUN_LOG.schema, values)
        )
        warehouse.append(RUN_LOG, spark.range(0, 1, 1, 1).select(*columns))

    completed_stages = {row.stage_name for row in read_completed_stages().collect()}
    for stage_no, stage in enumerate(STAGES, 1):
        if stage.name in completed_stages:
            continue
        try:
            (n_rows,) = (
                stage.job(spark, data_dir, settings)
                .selectExpr(f"coalesce({stage.n_rows}, 0)")
                .first()
            )
        except Exception as error:
            append_run_log(
                settings.today,
                stage_no,
                stage.name,
                "failed",
                None,
                f"{type(error).__name__}: {error}",
            )
            raise
        append_run_log(settings.today, stage_no, stage.name, "done", n_rows, None)
        logger.info("Stage %s stored %d rows", stage.name, n_rows)
    return read_completed_stages().select("stage_no", "stage_name", "n_rows")
