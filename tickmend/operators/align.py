"""Interpolate nulls in a series, and align two series whose clocks are slightly offset.

These operators use ordered scans instead of range joins, so their cost stays linear however dense a series is.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.operators.series import (
    SkewSplit,
    RunningAggregate,
    Series,
    first_after,
    last_before,
    sum_before,
)


def _interpolate_sql(left: str, right: str) -> str:
    """Return SQL that interpolates at `_position` between `_left` and `_right`. If one value is null, use the other."""
    slope = f"({right} - {left}) / (_right._position - _left._position)"
    return (
        f"coalesce({slope} * (_position - _left._position) + {left}, {left}, {right})"
    )


def _nearest_non_null(value_col: str) -> dict[str, RunningAggregate]:
    non_null_sql = (
        f"if({value_col} IS NULL, NULL, struct(_position, {value_col} AS value))"
    )
    return {"_left": last_before(non_null_sql), "_right": first_after(non_null_sql)}


def fill_null_arrays(df: DataFrame, series: Series, array_col: str) -> DataFrame:
    """Fill null arrays in `array_col` by linear interpolation on row position, ignoring elapsed time.

    Leading and trailing nulls take the nearest non-null array. An all-null series stays null.
    """
    with_neighbours = series.scan(
        df, {"_position": sum_before("1")}, _nearest_non_null(array_col)
    )
    interpolated = f"zip_with(_left.value, _right.value, (earlier, later) -> {_interpolate_sql('earlier', 'later')})"
    filled = expr(f"coalesce({array_col}, {interpolated}, _left.value, _right.value)")
    return with_neighbours.withColumn(array_col, filled).selectExpr(*df.columns)


def fill_null_elements(df: DataFrame, series: Series, array_col: str) -> DataFrame:
    """Fill null elements of `array_col` by linear interpolation on row position, separately for each array index.

    Nulls are rare, so only they and their neighbours are exploded into rows. The original row is kept
    under index -1, and the interpolated values are merged back into it at the end.
    """
    row_key = [*series.keys, *series.order]
    row_sql = f"if(_index = -1, struct({', '.join(name for name in df.columns if name not in row_key)}), NULL)"
    aggregates = {
        "_position": sum_before("1"),
        "_before": last_before(array_col),
        "_after": first_after(array_col),
    }
    near_null = f"{array_col}[index] + coalesce(_before, {array_col})[index] + coalesce(_after, {array_col})[index] IS NULL"
    indexes = f"filter(sequence(-1, size({array_col}) - 1), index -> if(index = -1, true, {near_null}))"
    elements = (
        series.scan(df, aggregates)
        .selectExpr(*df.columns, "_position", f"explode_outer({indexes}) AS _index")
        .selectExpr(
            *row_key,
            "_position",
            "_index",
            f"get({array_col}, _index) AS _value",
            f"{row_sql} AS _row",
        )
    )
    fill_sql = f"struct(_index, {_interpolate_sql('_left.value', '_right.value')})"
    return (
        replace(series, keys=[*series.keys, "_index"])
        .scan(elements, _nearest_non_null("_value"))
        .filter("_value IS NULL")
        .selectExpr(
            *row_key,
            "_row",
            f"collect_list({fill_sql}) OVER (PARTITION BY {', '.join(row_key)}) AS _fills",
        )
        .filter("_row IS NOT NULL")
        .selectExpr(*row_key, "_row.*", "map_from_entries(_fills) AS _fills")
        .withColumn(
            array_col,
            expr(
                f"transform({array_col}, (value, index) -> coalesce(value, _fills[index]))"
            ),
        )
        .drop("_fills")
    )


def join_earliest_within_tolerance(
    df: DataFrame,
    lookup_df: DataFrame,
    skew_split: SkewSplit,
    time_col: str,
    value_col: str,
    tolerance_s: int,
) -> DataFrame:
    """Add `value_col` from the earliest `lookup_df` row with the same `skew_split` keys within +/- `tolerance_s`."""
    tolerance = f"INTERVAL {tolerance_s} SECONDS"
    left_df = df.selectExpr("*", f"{time_col} - {tolerance} AS _at", "false AS _lends")
    right_df = lookup_df.selectExpr(
        *skew_split.keys,
        f"{time_col} AS _at",
        "true AS _lends",
        f"{value_col} AS _value",
    )
    combined_df = skew_split.gather(
        left_df.unionByName(right_df, allowMissingColumns=True)
    )
    next_candidate = first_after("if(_lends, struct(_at, _value), NULL)")
    return (
        skew_split.series(skew_split.keys, "_at", "_lends")
        .scan(combined_df, {"_offer": next_candidate})
        .filter("NOT _lends")
        .selectExpr(
            *df.columns,
            f"if(_offer._at <= {time_col} + {tolerance}, _offer._value, NULL) AS {value_col}",
        )
    )


def match_times(
    times_df: DataFrame,
    skew_split: SkewSplit,
    time_col: str,
    asks: str,
    offers: str,
    tolerance_s: int,
) -> DataFrame:
    """Match distinct query times to candidate times within +/- `tolerance_s`.

    `asks` and `offers` are SQL predicates that select the query times and the candidate times respectively.

    Returns the `skew_split` keys and `time_col` for each query time, with `n_matches`, `earliest_time` and
    `nearest_time` (the earlier one on a tie). Each query time is expanded into three markers that are sorted
    among the candidates: the start, centre and end of its tolerance window.
    """
    tolerance = f"INTERVAL {tolerance_s} SECONDS"
    start, candidate, centre, end = range(4)
    markers = times_df.selectExpr(
        "*",
        f"stack(4, {time_col} - {tolerance}, {start}, {time_col}, {candidate}, {time_col}, {centre}, {time_col} + {tolerance}, {end})"
        " AS (_at, _kind)",
    ).filter(f"if(_kind = {candidate}, {offers}, {asks})")
    candidate_time = f"if(_kind = {candidate}, _at, NULL)"
    scanned = skew_split.series(skew_split.keys, "_at", "_kind").scan(
        markers,
        {
            "_passed": sum_before(f"int(_kind = {candidate})"),
            "_last": last_before(candidate_time),
            "_next": first_after(candidate_time),
        },
    )
    nearest_sql = (
        f"if(_next - {time_col} < {time_col} - _last, _next, coalesce(_last, _next))"
    )
    return (
        scanned.filter(f"_kind != {candidate}")
        .groupBy(*skew_split.keys, time_col)
        .agg(
            expr("max(_passed) - min(_passed) AS n_matches"),
            expr("min(_next) AS earliest"),
            expr(f"min({nearest_sql}) FILTER (WHERE _kind = {centre}) AS nearest"),
        )
        .selectExpr(
            *skew_split.keys,
            time_col,
            "n_matches",
            "if(n_matches > 0, earliest, NULL) AS earliest_time",
            "if(n_matches > 0, nearest, NULL) AS nearest_time",
        )
    )
