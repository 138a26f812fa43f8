"""Readers for the CSV files written by live capture: amounts, rates and status flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    when,
)

from tickmend.functions.documents import (
    split_csv_cells,
    csv_first_record,
    csv_header,
    unquote,
)
from tickmend.functions.feed import WITHDRAWN_NUMBER, format_combination, pool_code
from tickmend.functions.numbers import read_double, read_integer
from tickmend.functions.times import to_wall_time
from tickmend.operators.frames import compute_once
from tickmend.sources.landing import (
    validate_feed_files,
    select_feed_files,
    parse_csv_records,
    extract_file_name_number,
    extract_event_numbers,
    get_readable_files,
    with_day_offset,
)

# Maps each tick column to its source CSV header.
_TICK_HEADERS = {
    "num_session": "numerosession",
    "num_event": "numeroCourse",
    "pool_total": "totaltransaction_value",
    "collected_s": "collected_at",
}
_CLOCK_HEADERS = {"update_ms": "updateTime", "offset_ms": "updateTimeOffset"}
AMOUNT_HEADERS = {
    **_TICK_HEADERS,
    **_CLOCK_HEADERS,
    "typeoperation": "typeoperation",
    "cell": "listeCombinaisons",
}
RATE_HEADERS = {
    **_TICK_HEADERS,
    "num_service": "num_service",
    "return_rate": "return_rate",
    "update_ms": "live_update_ts",
    "direct_ms": "dateMajDirect",
}

# An amount cell looks like {'combinaison': [3, 'NP'], 'totaltransaction_value': 500}, with None for a missing amount.
_ELEMENT_PATTERN = r" *+(?:-?[0-9]++(?:\.0*+)?|'NP') *+"
_AMOUNT_CELL_PATTERN = (
    rf"\A *+\{{ *+'combinaison' *+: *+(\[(?:{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN})*+)?) *+\] *+,"
    r" *+'totaltransaction_value' *+: *+(?:None|-?[0-9]++(?:\.[0-9]*+)?) *+\} *+\z"
)


def _parse_tick_columns() -> dict[str, Column]:
    return {
        "num_session": read_integer(col("num_session")),
        "num_event": read_integer(col("num_event"), "int"),
        "pool_total": read_integer(col("pool_total")),
        "collected_ms": rint(read_double(col("collected_s")) * 1000).try_cast("bigint"),
    }


def _parse_clock_columns() -> dict[str, Column]:
    return {name: read_integer(col(name)) for name in _CLOCK_HEADERS}


def _build_local_time_columns() -> dict[str, Column]:
    epoch_columns = {"update_time": "update_ms", "collected_at": "collected_ms"}
    return {
        name: to_wall_time(col(epoch_column), col("offset_ms"))
        for name, epoch_column in epoch_columns.items()
    }


def read_amount_records(landing_df: DataFrame) -> DataFrame:
    """Read amount files with `parse_amount_records`. A cell that fails to parse is preserved in `detail`.

    To avoid reading bodies twice, an unreadable file also gets a row: `row_no` 0, a `reason`, and its name as `detail`.
    """
    records = parse_amount_records(
        parse_csv_records(validate_feed_files(landing_df, "amounts"), AMOUNT_HEADERS)
    )
    return records.selectExpr(
        *(
            "file_id",
            "row_no",
            "feed_day",
            "feed",
            "typeoperation",
            "combinaison",
            *_CLOCK_HEADERS,
        ),
        *(
            "num_session",
            "num_event",
            "pool_total",
            *_build_local_time_columns(),
            "pool",
            "combination",
            "num_service",
            "amount",
        ),
        "IF(row_no = 0, problem, reason) AS reason",
        "CASE WHEN row_no = 0 THEN file_name WHEN reason IS NOT NULL THEN cell END AS detail",
    )


def parse_amount_records(raw_df: DataFrame) -> DataFrame:
    """Parse the `AMOUNT_HEADERS` string columns, and derive local times from each record's own UTC offset.

    A record is a valid tick if its `reason` is null.
    """
    # The capture group includes the list's opening bracket, so only a malformed cell yields ''.
    extracted_df = compute_once(
        raw_df, opened_list=regexp_extract("cell", _AMOUNT_CELL_PATTERN, 1)
    )
    raw_list = col("opened_list")
    normalized_list = replace(
        regexp_replace(raw_list, r"\.0*|[\[ ]", ""),
        lit("'NP'"),
        lit(str(WITHDRAWN_NUMBER)),
    )
    parsed_df = compute_once(
        extracted_df.withColumns(_parse_tick_columns() | _parse_clock_columns()),
        listed=when(raw_list != "", normalized_list),
        amount_text=expr("btrim(substring_index(cell, ':', -1), ' }')"),
    ).drop("opened_list")
    members_sql = "if(listed = '', array(), try_cast(split(listed, ',') AS array<int>))"
    reason_sql = """CASE
        WHEN cell IS NULL THEN 'missing_combination'
        WHEN combinaison IS NULL OR listed != '' AND get(sort_array(combinaison), 0) IS NULL
        THEN 'malformed_combination' END"""
    derived_columns = {
        **_build_local_time_columns(),
        "pool": pool_code(),
        "combination": format_combination(col("combinaison")),
        "num_service": expr("if(size(combinaison) = 1, get(combinaison, 0), NULL)"),
        "amount": read_integer(col("amount_text")),
        "reason": expr(reason_sql),
    }
    return parsed_df.selectExpr("*", f"{members_sql} AS combinaison").withColumns(
        derived_columns
    )


def read_file_offsets(landing_df: DataFrame) -> DataFrame:
    """Return the earliest `update_ms` per amount file and `offset_ms`, which is all `get_daily_utc_offsets` needs."""
    records = parse_csv_records(
        select_feed_files(landing_df, "amounts"), _CLOCK_HEADERS
    ).withColumns(_parse_clock_columns())
    return records.groupBy("feed_day", "file_id", "offset_ms").agg(
        expr("min(update_ms) AS update_ms")
    )


def get_daily_utc_offsets(amount_records: DataFrame) -> DataFrame:
    """Return each day's `offset_ms`, taken from its earliest amount record with a non-null offset."""
    return (
        amount_records.groupBy("feed_day", "offset_ms")
        .agg(expr("min(if(offset_ms IS NULL, NULL, update_ms)) AS first_ms"))
        .filter("first_ms IS NOT NULL")
        .groupBy("feed_day")
        .agg(expr("min(struct(first_ms, offset_ms)).offset_ms AS offset_ms"))
    )


def read_rate_records(landing_df: DataFrame) -> DataFrame:
    """Read valid rate files with `parse_rate_records`."""
    return parse_rate_records(
        parse_csv_records(get_readable_files(landing_df, "rates"), RATE_HEADERS),
        "file_id",
        "row_no",
    )


def parse_rate_records(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the `RATE_HEADERS` string columns. Timestamps remain UTC epoch milliseconds."""
    typed_columns = {
        **_parse_tick_columns(),
        "update_ms": coalesce(
            read_integer(col("update_ms")), read_integer(col("direct_ms"))
        ),
        "num_service": read_integer(col("num_service"), "int"),
        "return_rate": read_double(col("return_rate")),
    }
    return raw_df.withColumns(typed_columns).selectExpr(
        *extra_columns, "feed_day", *typed_columns
    )


def localise_rates(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add local times to parsed rate records.

    Rate files have no UTC offset, so `offsets` comes from the amount records via `get_daily_utc_offsets`.
    """
    return with_day_offset(records, offsets).withColumns(_build_local_time_columns())


def read_flags(landing_df: DataFrame) -> DataFrame:
    """Return one row per status file: its first record's flag, timestamped with the whole epoch seconds in its name."""
    body = col("body")
    flag_position = array_position(csv_header(body), "available_flag").cast("int")
    raw_df = get_readable_files(landing_df, "flags").withColumn(
        "cell", get(split_csv_cells(csv_first_record(body)), flag_position - 1)
    )
    return parse_flag_records(
        raw_df.withColumn("cell", unquote(col("cell"))), "file_id"
    )


def parse_flag_records(raw_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Parse `cell` as a boolean flag, and extract the event and poll time from the status file's `file_name`."""
    flag_text = lower("cell")
    return raw_df.withColumns(extract_event_numbers()).select(
        *extra_columns,
        "feed_day",
        "num_session",
        "num_event",
        extract_file_name_number(2, "bigint").alias("polled_epoch_s"),
        when(flag_text == "true", True)
        .when(flag_text == "false", False)
        .alias("available_flag"),
    )
