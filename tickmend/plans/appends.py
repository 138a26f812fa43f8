"""Append to warehouse tables with schema enforcement, constraint checks and exactly-once delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tickmend.operators.conform import convert_text, normalise_for_storage
from tickmend.operators.constraints import (
    ACCEPTED,
    REJECTED,
    reject_nulls,
    reject_orphans,
    reject_repeats,
    reject_where,
)
from tickmend.operators.frames import empty_dataframe, union_all
from tickmend.operators.keys import next_surrogate_key
from tickmend.plans.landed import RECORD_KEY
from tickmend.session import run_concurrently, stage
from tickmend.sinks.warehouse import Table, Warehouse
from tickmend.sources.landing import parse_csv_records
from tickmend.sources.tables import SCHEMAS

MEMBERS = Table(
    "members",
    f"member_key bigint, feed_day date, {SCHEMAS['roster_entries']}",
    ["entity_id"],
)
REJECTED_MEMBERS = Table(
    "rejected_members",
    f"{SCHEMAS['roster_entries']}, reject_reason string",
    ["entity_id"],
    partition_by=(),
)

CONFORMED_ROSTER = Table(
    "conformed_roster",
    """feed_day date, file_id bigint, row_no int, num_service int, result_order int, rate_a double,
    time_a_ms bigint, organization_name string, revision_no int""",
    RECORD_KEY,
)
FAILED_VALUES = Table(
    "failed_values",
    "feed_day date, file_id bigint, file_name string, row_no int, target_column string, text string",
    [*RECORD_KEY, "target_column"],
)
_CONVERSION_STATUSES = ("absent", "empty", "converted", "failed")

RAW_TICKS = {
    feed: Table(
        f"raw_{name}",
        f"{SCHEMAS[name]}, delivery_id bigint",
        ["event_id"],
        ["feed_day", "delivery_id"],
    )
    for feed, name in (("amounts", "amount_ticks"), ("rates", "rate_ticks"))
}


def append_members(
    entries: DataFrame, schedule: DataFrame, warehouse: Warehouse
) -> None:
    """Append entries with a known event and a non-null `num_service` that is unique within it; quarantine the rest.

    Entries that are already stored are left unchanged and keep their surrogate keys.
    """
    natural_key = ["event_id", "num_service"]
    existing = warehouse.read(MEMBERS)
    validated = reject_nulls(entries, ["num_service"], "null_number")
    validated = reject_orphans(
        validated,
        schedule.select("event_id", "feed_day"),
        ["event_id"],
        "unknown_event",
    )
    validated = reject_repeats(validated, natural_key, ["entity_id"], "duplicate")
    joined = validated.join(
        existing.selectExpr(*natural_key, "entity_id AS holder"), natural_key, "left"
    )
    new_entries = stage(
        reject_where(joined, "holder != entity_id", "duplicate").join(
            existing, "entity_id", "left_anti"
        )
    )
    columns = {
        field.name: normalise_for_storage(col(field.name), field.dataType)
        for field in entries.schema
    }
    columns["result_order"] = expr("coalesce(result_order, 0)")
    columns["member_key"] = next_surrogate_key(existing, "member_key", ["entity_id"])
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            MEMBERS, new_entries.filter(ACCEPTED).withColumns(columns)
        ),
        lambda: warehouse.append_new(REJECTED_MEMBERS, new_entries.filter(REJECTED)),
    )


def append_conformed(
    files: DataFrame, column_map: Mapping[str, str], table: Table, warehouse: Warehouse
) -> DataFrame:
    """Conform the CSV records of `files` to the table's schema and append them; `column_map` maps columns to headers.

    Columns missing from the map or a file are null. Values that fail conversion are also null and are recorded in
    `FAILED_VALUES`. Returns the counts of absent, empty, converted and failed cells per day and target column.
    """
    records = stage(
        parse_csv_records(files, column_map).select(
            "feed_day", "file_name", *RECORD_KEY, "positions", *column_map
        )
    )
    typed_columns = {
        name: convert_text(col(name), table.schema[name].dataType)
        for name in column_map
    }
    status_structs = (
        struct(
            lit(name).alias("target_column"),
            col(name).alias("text"),
            when(expr(f"positions.{name} = 0"), "absent")
            .when(expr(f"{name} IS NULL"), "empty")
            .when(column.isNotNull(), "converted")
            .otherwise("failed")
            .alias("verdict"),
        )
        for name, column in typed_columns.items()
    )
    cells = records.select(
        "feed_day", "file_name", *RECORD_KEY, inline(array(*status_structs))
    )
    conformed = union_all(
        [
            records.withColumns(typed_columns),
            empty_dataframe(warehouse.spark, table.schema),
        ]
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_new(table, conformed),
        lambda: warehouse.append_new(FAILED_VALUES, cells.filter("verdict = 'failed'")),
    )
    counts = (
        expr(f"count_if(verdict = '{status}') AS n_{status}")
        for status in _CONVERSION_STATUSES
    )
    return (
        cells.groupBy("feed_day", "target_column")
        .agg(*counts)
        .withColumn("conforms", expr("n_failed = 0"))
    )


def append_delivery(
    df: DataFrame, delivery_id: int, table: Table, warehouse: Warehouse
) -> bool:
    """Idempotently append a delivery of rows that have no unique key, and return whether this call wrote it.

    Each delivery has its own partition within a day, so late-arriving rows are added without rewriting the day,
    and a retry overwrites the partial output of a failed attempt. A commit log row marks the delivery as complete.
    """
    commit_log = Table(
        f"{table.name}_deliveries",
        "delivery_id bigint",
        ["delivery_id"],
        partition_by=(),
    )
    delivery_df = table.check(
        df.withColumn("delivery_id", lit(delivery_id).cast("bigint"))
    )
    if (
        not warehouse.read(commit_log)
        .filter(col("delivery_id") == delivery_id)
        .isEmpty()
    ):
        return False
    warehouse.replace_partitions(table, delivery_df)
    warehouse.append(
        commit_log,
        warehouse.spark.range(delivery_id, delivery_id + 1, 1, 1).toDF("delivery_id"),
    )
    return True
