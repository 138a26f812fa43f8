"""Jobs that process the raw tick and payout feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmend.functions.numbers import final_rate, floor_cents, live_rate
from tickmend.plans import observed
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sources.tables import InputTables


def drop_falling_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag stale snapshots of any operation type, i.e. those with a lower total than an earlier snapshot."""
    return observed.flag_stale_snapshots(InputTables(spark, data_dir)["amount_ticks"])


def repair_amount_dips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair small dips in each combination's observed amounts, both in a single pass and until convergence."""
    return observed.repair_amounts(
        InputTables(spark, data_dir)["amount_ticks"], settings.dip_tolerance
    )


def peel_falling_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the observed snapshots to drop, and in which pass, so that every member's series is monotonic."""
    return observed.flag_non_monotonic_snapshots(
        InputTables(spark, data_dir)["amount_ticks"]
    )


def match_pool_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match the snapshots of pool A and pool B by timestamp."""
    return observed.match_snapshots(
        InputTables(spark, data_dir)["amount_ticks"], settings.match_tolerance_s
    )


def top_pair_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time series of the member pairs with the highest amounts in each event."""
    return observed.top_pairs(
        InputTables(spark, data_dir)["amount_ticks"], settings.top_pairs
    )


def floor_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Round down each tick's amount and pool total to match the published figures."""
    return InputTables(spark, data_dir)["amount_ticks"].select(
        "event_id",
        "typeoperation",
        "update_time",
        "amount",
        floor_cents(col("amount")).alias("floored_amount"),
        floor_cents(col("pool_total")).alias("floored_total"),
    )


def round_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each payout's rate, rounded for live display and for final payment."""
    rate = col("payout_rate")
    return InputTables(spark, data_dir)["payouts"].select(
        "payout_id",
        live_rate(rate).alias("floored_rate"),
        final_rate(rate).alias("final_rate"),
    )
