"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows found in exactly one of two DataFrames with the same columns. Nulls compare equal."""
    tagged_df = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(2))
    )
    return (
        tagged_df.groupBy(*left.columns)
        .agg(bit_or("_side").alias("_side"))
        .filter("_side != 3")
        .drop("_side")
    )


def select_matching_columns(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of `reference_df` from `rows`, in the same order, escaping special characters in names."""
    return rows.select(
        *("`{}`".format(name.replace("`", "``")) for name in reference_df.columns)
    )


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes `keys`, widening integers so that equal values of different widths match, as in a join."""
    narrow_int_cols = {
        name
        for name, data_type in df.dtypes
        if data_type in ("tinyint", "smallint", "int")
    }
    widened_keys = (f"bigint({key})" if key in narrow_int_cols else key for key in keys)
    return f"hash({', '.join(widened_keys)})"


def inner_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `rows` to `lookup` so that only `lookup` can be broadcast.

    Spark estimates sizes from compressed files and ignores upstream fan-out, so it may mistake `rows` for the
    small side. A left outer join cannot broadcast `rows`, and the optimizer does not rewrite it to an inner join
    under a null-safe filter that compares both sides.
    """
    match_col = _unique_column_name("_match", rows, lookup)
    joined_df = rows.join(
        lookup.selectExpr("*", f"{_key_hash_sql(lookup, keys)} AS {match_col}"),
        list(keys),
        "left",
    )
    return joined_df.filter(f"{match_col} <=> {_key_hash_sql(rows, keys)}").drop(
        match_col
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to a `lookup` with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits a hot key across
    tasks, but only if both sides come directly from a shuffle and nothing downstream relies on its partitioning.
    An adjacent aggregation or join on the same keys prevents that, so a derived hash column is added to the
    join keys to force a dedicated shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_col = _unique_column_name("_route", rows, lookup)
    left, right = (
        df.selectExpr("*", f"{_key_hash_sql(df, keys)} AS {hash_col}")
        for df in (rows, lookup)
    )
    keys.append(hash_col)
    return (
        inner_join_lookup(left, right, keys)
        if how == "inner"
        else left.join(right, keys, how)
    ).drop(hash_col)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins against it are pruned from the plan."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*columns).limit(0)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into the filters and lambdas that use it, which would re-evaluate it
    for every condition and array element. Expressions inside a generator are never inlined.
    """
    return rows.select(
        "*",
        inline(
            F.array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def explode_arrays(rows: DataFrame, **arrays: str) -> DataFrame:
    """Explode equal-length `arrays` into one row per position, naming each element column after its keyword."""
    (first_name, first_array), *others = arrays.items()
    exploded_df = rows.selectExpr(
        "*", f"posexplode_outer({first_array}) AS (_index, {first_name})"
    )
    return exploded_df.selectExpr(
        "*", *(f"get({array}, _index) AS {name}" for name, array in others)
    ).drop("_index")
