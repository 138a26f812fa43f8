"""Jobs that build features for analysis and models."""

from pyspark.sql import DataFrame, SparkSession

from tickmend.operators.frames import look_up
from tickmend.plans import countdown, decisions, features
from tickmend.plans.feeds import Feeds
from tickmend.session import repartition_small_scan
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables


def _entries_with_form(inputs: InputTables, settings: Settings) -> DataFrame:
    return features.with_form(
        look_up(
            repartition_small_scan(inputs["roster_entries"]),
            inputs["event_schedule"],
            "event_id",
        ),
        settings,
    )


def countdown_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the wall-clock times at which each event is sampled before it closes."""
    inputs = InputTables(spark, data_dir)
    anchors = countdown.anchors(inputs["event_schedule"], inputs["flag_polls"])
    return countdown.grid(anchors, settings.countdown.labels())


def resample_countdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample pool B amounts at each countdown label, write one wide row per member, and return them unpivoted."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    labels = settings.countdown.labels()
    warehouse = Warehouse(spark, settings.output)
    table = countdown.wide_table(labels)
    wide_df = countdown.widen(
        countdown.resampled_pool_b(feeds, labels, settings), labels
    )
    warehouse.replace_partitions(
        table, look_up(wide_df, feeds.schedule, "event_id"), scope=feeds.schedule
    )
    return countdown.lengthen(warehouse.read(table), labels)


def countdown_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each member's share of pool B at every countdown label."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    return countdown.shares(
        countdown.resampled_pool_b(feeds, settings.countdown.labels(), settings)
    )


def replay_decision_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each member's point-in-time state and pick reward per step before the scheduled start, partitioned by day."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    tables = (
        inputs[name] for name in ("amount_ticks", "event_schedule", "roster_entries")
    )
    states = decisions.build_known_states(*tables, settings.countdown.labels())
    warehouse.replace_all(
        decisions.STATES, decisions.with_reward(states, inputs["payouts"])
    )
    return warehouse.read(decisions.STATES).drop("feed_day")


def finish_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each member's finishing margin, in lengths, to the previous finisher and to the winner."""
    return features.compute_margins(
        InputTables(spark, data_dir)["roster_entries"], settings
    )


def form_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode each entry's form string into one row per recent result."""
    return features.explode_form(
        _entries_with_form(InputTables(spark, data_dir), settings)
    )


def form_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each entry's recent results into a fixed set of model input columns."""
    return features.pivot_form(
        _entries_with_form(InputTables(spark, data_dir), settings)
    )


def form_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each entry's recent finishing positions in the same category as its current event."""
    return features.pivot_category_form(
        _entries_with_form(InputTables(spark, data_dir), settings)
    )


def peer_form_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each subject's recent form with that of its peers in the same event."""
    inputs = InputTables(spark, data_dir)
    standing = features.compute_standing(
        inputs["roster_entries"], inputs["event_schedule"], settings
    )
    return standing.select(
        "entity_id", "event_id", "mean_place", "peer_mean", "peer_ratio"
    )


def member_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each active member's features as of the event start, plus its win label, partitioned by day."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    warehouse = Warehouse(spark, settings.output)
    features_df = features.build_member_features(feeds, settings)
    warehouse.replace_partitions(
        features.MEMBER_FEATURES, features_df, scope=feeds.schedule
    )
    return warehouse.read(features.MEMBER_FEATURES)
