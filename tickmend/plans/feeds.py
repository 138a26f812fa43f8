"""A container for the five staged tables that reconciliation reads."""

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickmend.functions.feed import pool_code
from tickmend.operators.frames import look_up
from tickmend.sources.tables import InputTables

# Up to this many events are selected with a literal IN filter, so predicate pushdown can skip Parquet row groups.
_MAX_LISTED_EVENTS = 200


def find_complete_days(df: DataFrame) -> DataFrame:
    """Return the days that can be reconciled: those with rows for all three `pool` values, 'B', 'A' and 'rates'."""
    pool_counts = df.groupBy("feed_day").agg(expr("count(DISTINCT pool) AS n_pools"))
    return pool_counts.filter("n_pools = 3").select("feed_day")


@dataclass(frozen=True)
class Feeds:
    """DataFrames with the schemas of `event_schedule`, `roster_entries`, `amount_ticks`, `rate_ticks` and `flag_polls`."""

    schedule: DataFrame
    roster: DataFrame
    amounts: DataFrame
    rates: DataFrame
    flags: DataFrame

    @classmethod
    def read(cls, inputs: InputTables) -> "Feeds":
        table_names = (
            "event_schedule",
            "roster_entries",
            "amount_ticks",
            "rate_ticks",
            "flag_polls",
        )
        return cls(*(inputs[name] for name in table_names))

    def on_complete_days(self) -> "Feeds":
        """Return a copy with the amount and rate ticks filtered to the days from `find_complete_days`."""
        amount_pools = self.amounts.select("feed_day", pool_code().alias("pool"))
        complete_days = find_complete_days(
            amount_pools.union(self.rates.selectExpr("feed_day", "'rates'"))
        )
        is_complete = col("feed_day").isin([day for (day,) in complete_days.collect()])
        return replace(
            self,
            amounts=self.amounts.filter(is_complete),
            rates=self.rates.filter(is_complete),
        )

    def only(self, events: DataFrame) -> "Feeds":
        """Filter every feed to the `event_id` values in `events`, which should be cheap to scan."""
        event_ids = events.select("event_id")
        collected_ids = [
            event_id for (event_id,) in event_ids.take(_MAX_LISTED_EVENTS + 1)
        ]
        tables = [getattr(self, field.name) for field in fields(self)]
        if len(collected_ids) <= _MAX_LISTED_EVENTS:
            event_filter = col("event_id").isin(collected_ids)
            return Feeds(*(table.filter(event_filter) for table in tables))
        return Feeds(
            *(look_up(table, event_ids, "event_id", "left_semi") for table in tables)
        )
