"""Generate surrogate keys without a central sequence, and look them up by natural key."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmend.operators.frames import look_up

_NUM_BUCKETS = 2**16


def _serial_number_sql(natural_key: Sequence[str]) -> str:
    """Return SQL for a unique positive number per row that is deterministic for a given set of rows.

    A hash alone would collide across billions of rows, so it is only used to assign a bucket. Rows are
    then numbered within each bucket in parallel.
    """
    columns = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({columns}), {_NUM_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {columns})"
    return f"({row_number} - 1L) * {_NUM_BUCKETS} + {bucket} + 1"


def next_surrogate_key(
    existing_df: DataFrame, key_col: str, natural_key: Sequence[str]
) -> Column:
    """Generate surrogate keys above the maximum `key_col` in `existing_df`. `natural_key` must be unique per row."""
    (max_key,) = existing_df.selectExpr(f"coalesce(max({key_col}), 0)").first()
    return F.expr(f"{max_key}L + {_serial_number_sql(natural_key)}")


def packed_key(bits: Mapping[str, int]) -> Column:
    """Build a key from a row's own integer fields alone. `bits` maps each field's SQL expression to its bit width.

    Values that fit are bit-packed, which preserves locality and avoids collisions. The rare row with an out-of-range
    value falls back to a hash of all the fields, in the negative key range.
    """
    packed = "0L"
    in_range = " AND ".join(
        f"{field} BETWEEN 0 AND {2**width - 1}" for field, width in bits.items()
    )
    for field, width in bits.items():
        packed = f"(shiftleft({packed}, {width}) | {field})"
    return F.expr(
        f"IF({in_range}, {packed}, xxhash64({', '.join(bits)}) | shiftleft(1L, 63))"
    )


class KeyLookupRule(NamedTuple):
    """Set `key` to the lowest `id_column` among the rows of `table` that satisfy `where` and `match`.

    `match` maps columns of that table to SQL expressions over the input row. The columns in `carry` are copied
    from the matched row, so that later rules can join on them.
    """

    key: str
    table: str
    id_column: str
    match: Mapping[str, str]
    carry: Sequence[str] = ()
    where: str = "true"


def resolve_keys(
    df: DataFrame, rules: Sequence[KeyLookupRule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the lookup rules in order. No match or a null join key gives a null key, and rows are never duplicated."""
    for rule in rules:
        lookup_df = (
            tables[rule.table]
            .filter(rule.where)
            .groupBy(*(F.expr(f"{column} AS _{column}") for column in rule.match))
            .agg(
                F.expr(f"min({rule.id_column}) AS {rule.key}"),
                *(
                    F.expr(f"min_by({column}, {rule.id_column}) AS {column}")
                    for column in rule.carry
                ),
            )
        )
        keyed_df = df.selectExpr(
            "*", *(f"{expr} AS _{column}" for column, expr in rule.match.items())
        )
        join_keys = [f"_{column}" for column in rule.match]
        df = look_up(keyed_df, lookup_df, join_keys, "left").drop(*join_keys)
    return df
