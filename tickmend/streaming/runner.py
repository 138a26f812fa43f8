"""Write streams to warehouse tables with exactly-once semantics across restarts.

Late data is always accepted (there is no watermark), so Spark's state store never evicts a key. It is only used for
aggregates with far fewer keys than input rows. State that grows with the row count is kept in range-partitioned
tables instead: a micro-batch reads only the key ranges it overlaps and writes only those it changes, regardless of
table size. In both cases, consumers only need `Warehouse.read`.

Spark replays the last micro-batch if it stopped before committing it, so writes are idempotent: merges ignore
duplicates, sums track the last batch they include, and appends skip existing rows when a batch is replayed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tickmend.operators.frames import look_up
from tickmend.session import (
    run_concurrently,
    session_defaults,
    short_lived_stages,
    stage,
)
from tickmend.settings import Settings
from tickmend.sinks import ranges
from tickmend.sinks.ranges import RangePartitionedTable, AffectedRanges
from tickmend.sinks.warehouse import EVENT_BUCKET_COLUMN, Table, Warehouse
from tickmend.sources.tables import SCHEMAS, InputTables

POLL_KEY = ["event_id", "poll_id"]
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Keep state off-heap and checkpoint only the changes from each micro-batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class PollBatch:
    """Deduplicated `polls` with the `batch_id` of their first delivery. They can already be stored only on replay."""

    polls: DataFrame
    is_replay: bool
    warehouse: Warehouse

    def store(self, table: Table, df: DataFrame) -> None:
        """Append rows derived from these polls exactly once. The table is only read on replay."""
        (self.warehouse.append_new if self.is_replay else self.warehouse.append)(
            table, df
        )


def define_event_table(name: str, ddl: str, key: Sequence[str]) -> Table:
    """Define an append-mostly table partitioned by event ID bucket."""
    return Table(name, ddl, key, [EVENT_BUCKET_COLUMN])


def define_seen_polls_table(name: str) -> RangePartitionedTable:
    """Define the deduplication index for stream `name`, mapping each poll to the batch that first delivered it."""
    return RangePartitionedTable(
        f"{name}_seen", "poll_id bigint, batch_id bigint", ["poll_id"]
    )


def run(
    stream: DataFrame,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    settings: Settings,
    appends_to: Sequence[Table] = (),
) -> None:
    """Call `batch_handler` with each micro-batch and its ID, resuming from the warehouse's checkpoint for `name`.

    Tables in `appends_to` accumulate files with every micro-batch, so they are compacted periodically between batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(warehouse.spark):
            batch_handler(batch_df, batch_id)
            if (batch_id + 1) % settings.stream_batches_per_compaction == 0:
                for table in appends_to:
                    warehouse.compact(table)

    for table in appends_to:
        warehouse.recover(table)
    trigger = (
        {"processingTime": settings.stream_interval}
        if settings.stream_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", warehouse.path(f"stream_checkpoints/{name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    table: RangePartitionedTable,
    merge_fn: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Maintain and return `table` as `merge_fn` applied to the whole stream. `merge_fn` must ignore duplicate rows."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        ranges.merge(table, batch_df, merge_fn, warehouse, settings)

    run(stream, table.name, merge_batch, warehouse, settings)
    return warehouse.read(table)


def materialize_aggregate(
    agg_df: DataFrame,
    table: RangePartitionedTable,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Upsert the streaming aggregate `agg_df`, grouped by the table's key, into `table` and return the table.

    Spark holds one state row per key and emits current values only for the keys that a micro-batch updated.
    A replay starts from the state before that batch, so counts and sums are not double-counted.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # Table writes rely on adaptive query execution, which is disabled in a stateful stream's session.
        ranges.upsert(
            table, stage(updates_df, reader=warehouse.spark), warehouse, settings
        )

    with session_defaults(warehouse.spark, _STATE_STORE_CONF):
        run(table.check(agg_df), table.name, upsert_batch, warehouse, settings)
    return warehouse.read(table)


def run_poll_stream(
    polls: DataFrame,
    name: str,
    batch_handler: Callable[[PollBatch], None],
    warehouse: Warehouse,
    settings: Settings,
    appends_to: Sequence[Table] = (),
) -> None:
    """Run a poll stream, deduplicating each micro-batch against all earlier ones before calling `batch_handler`."""

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        deduped_df = stage(batch_df.distinct())
        seen_index = AffectedRanges(
            define_seen_polls_table(name), deduped_df, warehouse, settings
        )
        unseen_df, is_replay = deduped_df, False
        if seen_index.hit:
            joined_df = deduped_df.join(seen_index.stored(), "poll_id", "left")
            deduped_df = stage(
                joined_df.filter(coalesce("batch_id", batch_id_col) == batch_id_col)
            )
            unseen_df = deduped_df.filter("batch_id IS NULL")
            is_replay = not deduped_df.dropna(subset="batch_id").isEmpty()
        # Write the index first so that a replay can detect that the output tables may also have been written.
        seen_index.append(unseen_df.withColumn("batch_id", batch_id_col))
        batch_handler(
            PollBatch(
                deduped_df.withColumn("batch_id", batch_id_col), is_replay, warehouse
            )
        )

    run(polls, name, deduplicate_batch, warehouse, settings, appends_to)


def run_poll_stream_with_schedule(
    polls: DataFrame,
    name: str,
    batch_handler: Callable[[PollBatch], None],
    inputs: InputTables,
    warehouse: Warehouse,
    settings: Settings,
    appends_to: Sequence[Table] = (),
) -> None:
    """Call `run_poll_stream`, enriching each poll with the schedule columns for its event.

    The schedule is reloaded for each micro-batch, and polls with no matching event are buffered in a pending table.
    Once the event appears, they are processed with the next micro-batch or when the stream catches up and stops, so
    they are never processed after a later batch.
    """
    pending_table = define_event_table(
        f"{name}_parked", f"{SCHEMAS['live_polls']}, batch_id bigint", POLL_KEY
    )

    def get_resolved_polls(schedule_df: DataFrame) -> DataFrame | None:
        resolved_df = look_up(warehouse.read(pending_table), schedule_df, "event_id")
        return (
            resolved_df
            if warehouse.holds(pending_table)
            and not (resolved_df := stage(resolved_df)).isEmpty()
            else None
        )

    def remove_from_pending(resolved_df: DataFrame) -> None:
        warehouse.replace_rows(
            pending_table, resolved_df.limit(0), resolved_df.select("event_id")
        )

    def enrich_batch(batch: PollBatch) -> None:
        schedule_df = inputs["event_schedule"]
        joined_df = stage(look_up(batch.polls, schedule_df, "event_id", "left"))
        matched_batch = replace(batch, polls=joined_df.filter("feed_day IS NOT NULL"))
        if (resolved_df := get_resolved_polls(schedule_df)) is not None:
            matched_batch = PollBatch(
                stage(matched_batch.polls.unionByName(resolved_df).distinct()),
                True,
                warehouse,
            )
        run_concurrently(
            warehouse.spark,
            lambda: batch.store(pending_table, joined_df.filter("feed_day IS NULL")),
            lambda: batch_handler(matched_batch),
        )
        if resolved_df is not None:
            remove_from_pending(resolved_df)

    run_poll_stream(
        polls, name, enrich_batch, warehouse, settings, [pending_table, *appends_to]
    )
    with short_lived_stages(warehouse.spark):
        if (
            not settings.stream_interval
            and (resolved_df := get_resolved_polls(inputs["event_schedule"]))
            is not None
        ):
            batch_handler(PollBatch(resolved_df, True, warehouse))
            remove_from_pending(resolved_df)
