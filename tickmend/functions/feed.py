"""Feed constants and column expressions for pools, withdrawals and combinations of member numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    lit,
    sort_array,
    transform,
    try_divide,
    when,
)

from tickmend.functions.numbers import finite_or_null
from tickmend.functions.times import EPOCH

# Operation types for each single-member pool, with the national type first.
POOL_TYPES = {
    "B": ("option_type_B", "option_type_B_INTERNATIONAL"),
    "A": ("option_type_A", "option_type_A_INTERNATIONAL"),
}
PAIR_TYPE = "couple_type_B"

# Values of the roster's `statut` column, and the status of a finished event.
ACTIVE = "active_entry"
WITHDRAWN = "NON_active_entry"
FINISHED = "finish"

# Sentinel values used in a combination for 'NP' (a withdrawn member) and for any other text.
WITHDRAWN_NUMBER = 99
OTHER_NUMBER = 98


def pool_code() -> Column:
    """Map `typeoperation` to pool code 'B' or 'A', or null if it belongs to neither."""
    when_clauses = " ".join(
        f"WHEN typeoperation IN {types} THEN '{pool}'"
        for pool, types in POOL_TYPES.items()
    )
    return expr(f"CASE {when_clauses} END")


def in_pools(*pools: str) -> Column:
    """Check whether `typeoperation` belongs to one of `pools`, in a form that supports predicate pushdown."""
    return col("typeoperation").isin(
        [operation_type for pool in pools for operation_type in POOL_TYPES[pool]]
    )


def is_active() -> Column:
    """Check whether a roster entry is active. Only explicitly withdrawn entries are inactive."""
    return expr(f"statut IS DISTINCT FROM '{WITHDRAWN}'")


def rate_weight(rate: Column) -> Column:
    """Return the reciprocal of a finite, positive rate, which is proportional to the member's share of the pool."""
    return when(finite_or_null(rate) > 0, try_divide(lit(1.0), rate))


def tick_rank_sql(
    value_col: str,
    total_col: str = "pool_total",
    collected_at_col: str = "collected_at",
) -> str:
    """Return SQL for a ranking struct whose maximum selects the preferred tick among conflicting ones.

    The largest total ranks first, because revisions report a larger total. Ties are broken by the earliest
    collection time, then by the largest `value_col`. Nulls rank last.
    """
    return (
        f"struct({total_col}, {EPOCH} - {collected_at_col} AS earliness, {value_col})"
    )


def format_combination(members: Column) -> Column:
    """Join a combination's non-null elements in order, for example `3-7`."""
    return array_join(members.cast("array<string>"), "-")


def member_numbers(texts: Column) -> Column:
    """Parse a payout's combination into distinct member numbers in ascending order."""

    def parse_member_number(text: Column) -> Column:
        return (
            when(text == "NP", WITHDRAWN_NUMBER)
            .when(text.rlike(r"^ *+[0-9]{1,9} *+\z"), text.try_cast("int"))
            .otherwise(OTHER_NUMBER)
        )

    return sort_array(array_distinct(transform(texts, parse_member_number)))
