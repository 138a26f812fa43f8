"""Validation and record parsing for landing files, stored one per row in `landing_files`."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tickmend.functions.documents import (
    split_csv_cells,
    csv_first_record,
    csv_header,
    split_csv_records,
    is_complete_json,
    unquote,
)
from tickmend.operators.frames import compute_once
from tickmend.session import repartition_small_scan

# Collectors name an event's files Z<session>F<event> or R<session>C<event>.
_EVENT_NAME_PATTERN = r"\A(?:Z[0-9]+F|R[0-9]+C)[0-9]+"


class FileFormat(NamedTuple):
    """A feed's expected file format: a file name pattern, and a required header (CSV) or first character (JSON)."""

    name: str = ""
    header: str | None = None
    opening: str | None = None


FEED_FORMATS = {
    "programme": FileFormat(opening="{"),
    "roster": FileFormat(rf"{_EVENT_NAME_PATTERN}\.csv\z", header="num_service"),
    "payouts": FileFormat(rf"{_EVENT_NAME_PATTERN}\.json\z", opening="["),
    "amounts": FileFormat(header="listeCombinaisons"),
    "rates": FileFormat(header="return_rate"),
    "flags": FileFormat(
        rf"{_EVENT_NAME_PATTERN}_[0-9]+(?:\.[0-9]+)?\.csv\z", header="available_flag"
    ),
}


def _file_error_reason(feed: str) -> Column:
    """Return the reason a file of this feed fails validation, or null if it is valid."""
    file_format = FEED_FORMATS[feed]
    body = col("body")
    reason = when(~col("file_name").rlike(file_format.name), "misnamed").when(
        expr("coalesce(body, '') = ''"), "empty"
    )
    if file_format.header:
        reason = reason.when(
            array_position(csv_header(body), file_format.header) == 0, "missing_header"
        )
        return reason.when(csv_first_record(body) == "", "no_records")
    reason = reason.when(~is_complete_json(body), "incomplete_json")
    return reason.when(~body.rlike(rf"\A\s*+\{file_format.opening}"), "unexpected_json")


def select_feed_files(landing_df: DataFrame, feed: str) -> DataFrame:
    """Select all files of one feed, repartitioning small scans for parallelism."""
    return repartition_small_scan(landing_df.filter(col("feed") == feed))


def validate_feed_files(landing_df: DataFrame, feed: str) -> DataFrame:
    """Return all files of one feed, with the validation error in `problem` (null for valid files)."""
    return compute_once(
        select_feed_files(landing_df, feed), problem=_file_error_reason(feed)
    )


def get_readable_files(landing_df: DataFrame, feed: str) -> DataFrame:
    """Return the files of one feed that match its expected file name and format."""
    return select_feed_files(landing_df, feed).filter(_file_error_reason(feed).isNull())


def get_unreadable_files(landing_df: DataFrame, *feeds: str) -> DataFrame:
    """Return the files of `feeds` that fail validation, each with a `reason` and `row_no` 0."""
    reason = coalesce(
        *(when(col("feed") == feed, _file_error_reason(feed)) for feed in feeds)
    )
    return (
        compute_once(landing_df.filter(col("feed").isin(*feeds)), reason=reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "feed_day",
            "feed",
            "file_id",
            "0 AS row_no",
            "reason",
            "file_name AS detail",
        )
    )


def extract_file_name_number(position: int, data_type: str) -> Column:
    """Extract the number at zero-based `position` among the numbers in the file name."""
    return expr(
        f"try_cast(get(regexp_extract_all(file_name, '[0-9]+', 0), {position}) AS {data_type})"
    )


def extract_event_numbers() -> dict[str, Column]:
    """Extract `num_session` and `num_event` from an event's file name."""
    return {
        "num_session": extract_file_name_number(0, "bigint"),
        "num_event": extract_file_name_number(1, "int"),
    }


def get_event_files(landing_df: DataFrame, feed: str) -> DataFrame:
    """Return the readable files of a per-event feed, with `num_session` and `num_event` from their names."""
    return get_readable_files(landing_df, feed).withColumns(extract_event_numbers())


def with_day_offset(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join each record to its day's `offset_ms`, replacing any existing value; null if the day has no offset."""
    # One row per calendar day, so the size of the broadcast does not grow with the data.
    return records.drop("offset_ms").join(broadcast(offsets), "feed_day", "left")


def explode_csv_records(files_df: DataFrame) -> DataFrame:
    """Explode each `body` into one row per CSV record, with a one-based `row_no` and its raw `cells`.

    A file given a `problem` by `validate_feed_files` also gets a row 0, even if it is empty.
    """
    row_filter = (
        "row_no > 0 OR problem IS NOT NULL"
        if "problem" in files_df.columns
        else "row_no > 0"
    )
    records = files_df.select(
        "*", posexplode_outer(split_csv_records(col("body"))).alias("row_no", "record")
    )
    records = records.fillna(0, "row_no").filter(row_filter)
    return compute_once(
        records, cells=when(col("row_no") > 0, split_csv_cells(col("record")))
    ).drop("body", "record")


def parse_csv_records(
    files_df: DataFrame, column_headers: Mapping[str, str]
) -> DataFrame:
    """Parse CSV files into string columns, where `column_headers` maps each output column to its CSV header.

    A cell that is empty, missing from a short record or absent from the file is null. `positions` holds
    each column's one-based index in the file's header, or 0 if the file lacks it.
    """
    header_positions = (
        array_position("header", header).alias(name)
        for name, header in column_headers.items()
    )
    indexed_df = files_df.withColumn("header", csv_header(col("body"))).withColumn(
        "positions", struct(*header_positions)
    )
    selected_cells = expr(
        f"array({', '.join(f'get(cells, int(positions.{name}) - 1)' for name in column_headers)})"
    )
    records = compute_once(
        explode_csv_records(indexed_df.drop("header")),
        texts=transform(selected_cells, unquote),
    )
    return records.selectExpr(
        "* EXCEPT (cells, texts)",
        *(f"texts[{i}] AS {name}" for i, name in enumerate(column_headers)),
    )
