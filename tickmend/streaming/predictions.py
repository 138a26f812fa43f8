"""Scores and notification cards for upcoming events, refreshed whenever a newer roster arrives in time."""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickmend.models import outcomes
from tickmend.plans.events import event_labels
from tickmend.plans.features import compute_standing
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.ranges import RangePartitionedTable, AffectedRanges
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables
from tickmend.streaming import polls
from tickmend.streaming.runner import PollBatch, run_poll_stream_with_schedule

ROSTERS = RangePartitionedTable(
    "prediction_rosters", polls.ROSTERS.ddl, polls.ROSTERS.key
)
SCORES_TABLE = RangePartitionedTable(
    "prediction_scores",
    """event_id bigint, item_no int, poll_id bigint, event_name string, start_text string, n_active bigint,
    num_service int, subject_name string, win_probability double, pick_rank int""",
    ["event_id", "item_no"],
    rows_per_position=8,
)
CARDS_TABLE = RangePartitionedTable(
    "prediction_cards",
    "event_id bigint, poll_id bigint, card_text string",
    ["event_id"],
)


def rank_members(
    rosters_df: DataFrame, schedule_df: DataFrame, model: Model, settings: Settings
) -> DataFrame:
    """Score and rank the active members of polled rosters, returning rows for `SCORES_TABLE`.

    Polls do not include recent form, so it is treated as neutral.
    """
    null_columns = "string(NULL) AS form_text", "int(NULL) AS result_order"
    entries_df = polls.roster_entries(rosters_df).selectExpr(
        "*", "item_no AS entity_id", *null_columns
    )
    entrants_df = outcomes.prepare_entrants(
        compute_standing(entries_df, schedule_df.withColumns(event_labels()), settings),
        settings,
    )
    rank_sql = "row_number() OVER (PARTITION BY event_id ORDER BY win_probability DESC, item_no) AS pick_rank"
    return SCORES_TABLE.check(
        outcomes.with_win_probability(stage(entrants_df), model).selectExpr(
            "*", rank_sql
        )
    )


def format_prediction_cards(scores_df: DataFrame) -> DataFrame:
    """Build one card per event: its name and start time, then one line per member by descending win probability."""
    member_sql = "concat_ws(' ', '#' || num_service, subject_name)"
    line_sql = f"format_string('%d. %s (%.1f%%)', pick_rank, {member_sql}, 100 * win_probability) AS line"
    sorted_lines_sql = f"sort_array(collect_list(struct(pick_rank, {line_sql}))).line"
    card_sql = f"concat_ws('\\n', concat_ws(' starts ', event_name, start_text), {sorted_lines_sql}) AS card_text"
    return scores_df.groupBy("event_id", "poll_id", "event_name", "start_text").agg(
        expr(card_sql)
    )


def update_predictions(
    model: Model, inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Incrementally update scores and cards for events on or after `settings.train_before`, and return the scores."""

    def process_batch(batch: PollBatch) -> None:
        upcoming_polls = batch.polls.filter(col("feed_day") >= settings.train_before)
        polls.merge_rosters(upcoming_polls, ROSTERS, warehouse, settings)
        event_ids = upcoming_polls.select("event_id")
        rosters_df = (
            AffectedRanges(ROSTERS, event_ids, warehouse, settings)
            .stored()
            .join(event_ids, "event_id", "left_semi")
        )
        scores_df = stage(
            rank_members(rosters_df, inputs["event_schedule"], model, settings)
        )
        for table, df in (
            (SCORES_TABLE, scores_df),
            (CARDS_TABLE, format_prediction_cards(scores_df)),
        ):
            AffectedRanges(table, event_ids, warehouse, settings).replace_ids(
                event_ids, df
            )

    roster_stream = inputs.stream("live_polls").filter("feed = 'roster'")
    run_poll_stream_with_schedule(
        roster_stream, CARDS_TABLE.name, process_batch, inputs, warehouse, settings
    )
    return warehouse.read(SCORES_TABLE)
