"""The append-only dimension table, which maps (dim_name, natural_key) pairs to surrogate keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickmend.operators.frames import look_up, union_all
from tickmend.operators.keys import KeyLookupRule, next_surrogate_key
from tickmend.sinks.warehouse import Table, Warehouse
from tickmend.sources.tables import SCHEMAS

DIMENSIONS = Table("dimensions", SCHEMAS["dimension_rows"], ["dim_id"], partition_by=())
DIMENSION_VALUE_KEY = ["dim_name", "natural_key"]


class DimensionValueRule(NamedTuple):
    """Maps column `match` of `table` to a dimension. A new value is stored with the minimum `first_day` of its rows."""

    dim_name: str
    table: str
    match: str
    first_day: str = "feed_day"


def dimension_key_rule(key: str, dim_name: str, column: str) -> KeyLookupRule:
    """Build the rule that resolves `column` to its surrogate key in dimension `dim_name` of the 'dimensions' table."""
    return KeyLookupRule(
        key,
        DIMENSIONS.name,
        "dim_id",
        {"natural_key": column},
        where=f"dim_name = '{dim_name}'",
    )


def with_dimension_name(
    df: DataFrame, dim_name: str, warehouse: Warehouse
) -> DataFrame:
    """Look up the natural key for `<dim_name>_id` and add it as `<dim_name>_name`."""
    names = warehouse.read(DIMENSIONS).filter(col("dim_name") == dim_name)
    names = names.selectExpr(
        f"dim_id AS {dim_name}_id", f"natural_key AS {dim_name}_name"
    )
    return look_up(df, names, f"{dim_name}_id", "left")


def extract_dimension_values(
    rules: Sequence[DimensionValueRule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per occurrence of a dimension value, scanning each table once."""
    occurrences = []
    for table_name in dict.fromkeys(rule.table for rule in rules):
        stack_rows = [
            f"'{rule.dim_name}', {rule.match}, {rule.first_day}"
            for rule in rules
            if rule.table == table_name
        ]
        occurrences.append(
            tables[table_name]
            .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
            .toDF(*DIMENSION_VALUE_KEY, "first_day")
        )
    return union_all(occurrences)


def aggregate_dimension_values(occurrences: DataFrame) -> DataFrame:
    """Return each distinct non-null value with its occurrence count and earliest day."""
    return (
        occurrences.filter("natural_key IS NOT NULL")
        .groupBy(*DIMENSION_VALUE_KEY)
        .agg(expr("count(*) AS n_uses"), expr("min(first_day) AS first_day"))
    )


def insert_dimension_values(
    values: DataFrame, seed_rows: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Insert the values from `aggregate_dimension_values` that have no id yet, and return the full dimension table.

    The table is seeded with `seed_rows`. Stored rows are never updated, so foreign keys in fact tables stay valid.
    """
    stored = warehouse.read(DIMENSIONS)
    missing_seed_rows = seed_rows.join(stored, "dim_id", "left_anti")
    existing = stored.unionByName(missing_seed_rows)
    new_rows = values.join(existing, DIMENSION_VALUE_KEY, "left_anti").withColumn(
        "dim_id", next_surrogate_key(existing, "dim_id", DIMENSION_VALUE_KEY)
    )
    warehouse.append(
        DIMENSIONS, missing_seed_rows.unionByName(DIMENSIONS.check(new_rows))
    )
    return warehouse.read(DIMENSIONS)
