"""Count constraint violations in tables that cannot enforce constraints themselves.

Every constraint is expressed in terms of keys: each checked row emits a key (`claim`), and each parent table row emits
its referenced key (`offer`). Occurrences of a key beyond the `allowance` are violations unless the parent has that key.
Any number of constraints therefore need one scan per table, no join, and one shuffle of keys. Map-side partial
aggregation keeps frequent keys from skewing that shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tickmend.operators.frames import union_all


class Check(NamedTuple):
    """A constraint on `table`.

    `claim` and `offer` are SQL expressions for the checked key and the parent key. Rows with a null `claim` pass.
    """

    table: str
    name: str
    claim: str
    allowance: int = 0
    parent: str | None = None
    offer: str | None = None


def holds(table: str, name: str, condition: str) -> Check:
    """Build a CHECK constraint, violated by rows where the SQL `condition` is false. As in a database, null passes."""
    return Check(table, name, f"IF(NOT ({condition}), array(''), NULL)")


def unique(table: str, name: str, *key: str) -> Check:
    """Build a UNIQUE constraint, violated by all but one of the rows that share a `key`. Keys with a null pass."""
    return Check(table, name, _composite_key_sql(key), allowance=1)


def foreign_key(
    table: str,
    name: str,
    key: Sequence[str],
    parent: str,
    parent_key: Sequence[str] = (),
) -> Check:
    """Build a FOREIGN KEY constraint, violated by rows whose `key` is missing from `parent`. Keys with a null pass."""
    return Check(
        table,
        name,
        _composite_key_sql(key),
        parent=parent,
        offer=_composite_key_sql(parent_key or key),
    )


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], sample_col: str
) -> DataFrame:
    """Return one row per check, even for an empty table: `table_name`, `check_name`, `n_rows` and `n_broken`.

    `n_rows` is the table's row count. `first_<sample_col>` helps locate violations: it is the minimum of that integer
    column among the violating rows, or null if there are none or the table has no such column.
    """
    check_ids = tables[checks[0].table].sparkSession.range(len(checks), numPartitions=1)
    table_names = dict.fromkeys(
        name for check in checks for name in (check.table, check.parent) if name
    )
    key_dfs = [_keys(name, tables[name], checks, sample_col) for name in table_names]
    allowance = lit([check.allowance for check in checks])[col("check_no")]
    return (
        union_all(
            [*key_dfs, check_ids.selectExpr("int(id) AS check_no", "true AS is_offer")]
        )
        .groupBy("check_no", "key")
        .agg(
            expr("count_if(NOT is_offer) AS n_claims"),
            expr("bool_or(is_offer) AS is_offered"),
            expr("min(witness) AS witness"),
        )
        .withColumn(
            "n_broken",
            when(expr("key IS NULL OR is_offered"), 0).otherwise(
                col("n_claims") - allowance
            ),
        )
        .groupBy("check_no")
        .agg(
            expr("sum(n_claims) AS n_rows"),
            expr("sum(n_broken) AS n_broken"),
            expr(f"min(witness) FILTER (WHERE n_broken > 0) AS first_{sample_col}"),
        )
        .select(
            lit([check.table for check in checks])[col("check_no")].alias("table_name"),
            lit([check.name for check in checks])[col("check_no")].alias("check_name"),
            *("n_rows", "n_broken", f"first_{sample_col}"),
        )
    )


def _composite_key_sql(parts: Sequence[str]) -> str:
    """Return SQL for a composite key as a string array, whatever the types of `parts`, or null if any part is null."""
    all_non_null = " AND ".join(f"({part}) IS NOT NULL" for part in parts)
    return f"IF({all_non_null}, array({', '.join(f'string({part})' for part in parts)}), NULL)"


def _keys(
    name: str, df: DataFrame, checks: Sequence[Check], sample_col: str
) -> DataFrame:
    """Explode one table's rows into their checked keys and parent keys for every check that involves the table."""
    checked_keys = [
        (check_no, check.claim, False)
        for check_no, check in enumerate(checks)
        if check.table == name
    ]
    parent_keys = [
        (check_no, check.offer, True)
        for check_no, check in enumerate(checks)
        if check.parent == name
    ]
    structs = (
        "struct({} AS check_no, {} AS key, {} AS is_offer)".format(*spec)
        for spec in checked_keys + parent_keys
    )
    sample_sql = sample_col if sample_col in df.columns else "NULL"
    return df.selectExpr(
        f"inline(array({', '.join(structs)}))", f"bigint({sample_sql}) AS witness"
    )
