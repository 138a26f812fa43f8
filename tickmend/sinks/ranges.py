"""Tables range-partitioned by key, so that an update only reads and writes the affected ranges.

Each range is a partition `from_key=<lower bound>`, so the directory names are the only index and the table stays
plain Parquet. A new range starts at every key whose hash is a multiple of the target size. Ranges therefore average
that size regardless of id distribution or rows per id, and no row counts are needed. About one range in 20,000
exceeds ten times the target size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, get, lit, split, struct, when
from pyspark.sql.types import StructType

from tickmend.session import list_child_names, stage
from tickmend.settings import Settings
from tickmend.sinks.folders import KEY_RANGE_COLUMN
from tickmend.sinks.warehouse import Table, Warehouse


@dataclass(frozen=True)
class RangePartitionedTable(Table):
    """A range-partitioned table whose first key column is an integer id.

    A row's position (its sort key) is its id followed by `then_by`: non-null integer SQL expressions that depend only
    on the key. About `rows_per_position` rows share each position. `bounds` holds the lower bounds of the ranges that
    rows are assigned to on write.
    """

    partition_by: Sequence[str] = (KEY_RANGE_COLUMN,)
    then_by: Sequence[str] = ()
    rows_per_position: int = 1
    bounds: Sequence[str] = ()

    @cached_property
    def stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.ddl}, {KEY_RANGE_COLUMN} string")

    def position(self) -> Column:
        """Encode the sort key as a string whose lexicographic order matches its numeric order."""
        hex_parts = (
            f"lpad(hex(bigint({part}) ^ shiftleft(1L, 63)), 16, '0')"
            for part in (self.key[0], *self.then_by)
        )
        return expr(f"concat('x', {', '.join(hex_parts)})")

    def with_levels(self, rows: DataFrame) -> DataFrame:
        return self.located(rows).drop("_position")

    def located(self, rows: DataFrame) -> DataFrame:
        """Add each row's `_position` and its range: the greatest bound <= that position, found by binary search."""
        bounds = split(lit(",".join(self.bounds) or None), ",")
        steps = lit(
            [2**power for power in range(len(self.bounds).bit_length(), -1, -1)]
        )

        def search_step(index: Column, step: Column) -> Column:
            return when(
                get(bounds, index + step) <= col("_position"), index + step
            ).otherwise(index)

        with_position = rows.withColumn("_position", self.position())
        return with_position.withColumn(
            KEY_RANGE_COLUMN, get(bounds, aggregate(steps, lit(-1), search_step))
        )


class AffectedRanges:
    """The range partitions containing one batch's `keys`. Valid for a single write of rows with those keys."""

    def __init__(
        self,
        table: RangePartitionedTable,
        keys: DataFrame,
        warehouse: Warehouse,
        settings: Settings,
    ):
        warehouse.recover(table)
        self._warehouse = warehouse
        self._most_files = settings.stream_batches_per_compaction
        self._table = replace(table, bounds=self._stored_bounds(table))
        positions_per_range = max(settings.range_rows // table.rows_per_position, 1)
        affected_bounds, split_points, min_unassigned_position, *self._ids = (
            self._table.located(keys)
            .selectExpr(
                f"collect_set({KEY_RANGE_COLUMN})",
                f"collect_set(_position) FILTER (WHERE xxhash64(_position) % {positions_per_range} = 0)",
                f"min(_position) FILTER (WHERE {KEY_RANGE_COLUMN} IS NULL)",
                f"min({table.key[0]})",
                f"max({table.key[0]})",
            )
            .first()
        )
        self.hit = sorted(affected_bounds)
        self._cuts = {*split_points, min_unassigned_position} - {*affected_bounds, None}
        self._table = replace(table, bounds=sorted({*affected_bounds, *self._cuts}))

    def stored(self) -> DataFrame:
        """Read the stored rows in the affected ranges whose id is between the batch's minimum and maximum id."""
        return self._read(self.hit).filter(col(self._table.key[0]).between(*self._ids))

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, which must be new and must not have `stored` in their lineage.

        A range is rewritten only when a new row splits it, or when it has enough files to need compaction.
        """
        file_counts = Counter(
            path.split("/")[-2].partition("=")[2]
            for path in self._read(self.hit).inputFiles()
        )
        ranges_to_compact = {
            bound for bound, count in file_counts.items() if count >= self._most_files
        }
        ranges_to_split = {
            self.hit[index - 1]
            for point in self._cuts
            if (index := bisect_right(self.hit, point))
        }
        if ranges_to_compact | ranges_to_split:
            self._warehouse.rewrite(
                self._table, self._read(ranges_to_compact | ranges_to_split)
            )
        if self._table.bounds:
            self._warehouse.append(self._table, rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the stored rows that share an id with `rows`, which should be cheap to scan."""
        self.update(
            rows,
            lambda existing: rows.unionByName(
                existing.join(rows, self._table.key[0], "left_anti")
            ),
        )

    def replace_ids(self, ids: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows for `ids` and insert `rows`. Some ids may have no replacement rows.

        The other write methods assume every range retains its first key, so never mix them with this one on a table.
        """
        if self.hit:
            existing = self._read(self.hit)
            retained = existing.join(ids, self._table.key[0], "left_anti")
            self._warehouse.rewrite(
                self._table,
                self._table.check(rows).unionByName(retained),
                scope=existing,
            )
        else:
            self.append(rows)

    def update(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected ranges with `merge_fn` applied to their stored rows, or append `rows` if none exist."""
        if self.hit:
            self._warehouse.rewrite(self._table, merge_fn(self._read(self.hit)))
        else:
            self.append(rows)

    def _stored_bounds(self, table: Table) -> list[str]:
        entries = (
            name.partition("=")
            for name in list_child_names(
                self._warehouse.spark, self._warehouse.path(table.name)
            )
        )
        return [bound for column, _, bound in entries if column == KEY_RANGE_COLUMN]

    def _read(self, bounds: Iterable[str]) -> DataFrame:
        return self._warehouse.read_folders(
            self._table, [f"{KEY_RANGE_COLUMN}={bound}" for bound in bounds]
        )


def merge(
    table: RangePartitionedTable,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Merge `rows` into the table. `combine` must reduce its input to one row per key and ignore duplicates."""
    rows = stage(table.check(combine(rows)))
    _write_changes(
        table,
        rows,
        lambda matched: table.check(combine(matched.unionByName(rows))),
        warehouse,
        settings,
    )


def upsert(
    table: RangePartitionedTable,
    rows: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Upsert `rows` by key. They must be unique per key and should be cheap to scan."""
    rows = table.check(rows)
    _write_changes(table, rows, lambda _: rows, warehouse, settings)


def append_new(
    table: RangePartitionedTable,
    rows: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Append the `rows` whose key is not yet in the table. Rows must be distinct; key comparison is null-safe."""
    rows = stage(table.check(rows))
    affected = AffectedRanges(table, rows, warehouse, settings)
    if affected.hit:
        rows = stage(
            _null_safe_filter_join(rows, affected.stored(), table.key, "left_anti")
        )
    affected.append(rows)


def _write_changes(
    table: RangePartitionedTable,
    rows: DataFrame,
    resolve_conflicts: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Upsert the result of applying `resolve_conflicts` to the stored rows whose keys match `rows`.

    Unchanged ranges are not rewritten. Feeds often redeliver old rows, so a batch usually touches more ranges than it
    changes.
    """
    affected, changed = AffectedRanges(table, rows, warehouse, settings), rows
    if affected.hit:
        matched = _null_safe_filter_join(
            affected.stored(), rows, table.key, "left_semi"
        )
        changed = stage(
            _null_safe_filter_join(
                resolve_conflicts(matched),
                affected.stored(),
                table.schema.names,
                "left_anti",
            )
        )
        affected = AffectedRanges(table, changed, warehouse, settings)
    affected.update(
        changed,
        lambda existing: _null_safe_filter_join(
            existing, changed, table.key, "left_anti"
        ).unionByName(changed),
    )


def _null_safe_filter_join(
    rows: DataFrame, other: DataFrame, join_cols: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join on `join_cols` using null-safe equality."""
    join_key = struct(*join_cols).alias("_match")
    return (
        rows.select("*", join_key)
        .join(other.select(join_key), "_match", how)
        .drop("_match")
    )
