"""Arithmetic on local wall-clock times (`timestamp_ntz`), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_add,
    try_add,
    when,
)

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000_000

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def cut_time(time: Column, unit_us: int = MICROS_PER_SECOND) -> Column:
    """Round a timestamp down to a multiple of `unit_us` microseconds."""
    remainder_us = pmod(micros_between(expr(EPOCH), time), lit(unit_us))
    return timestamp_add("MICROSECOND", -remainder_us, time)


def round_time(time: Column) -> Column:
    """Round a timestamp to the nearest second, half to even."""
    epoch = expr(EPOCH)
    return timestamp_add(
        "SECOND", bround(seconds_between(epoch, time)).cast("bigint"), epoch
    )


def to_wall_time(epoch_ms: Column, offset_ms: Column) -> Column:
    """Convert a UTC instant to local time. Return null if either input is null or the year is outside 1 to 9999."""
    local_ms = try_add(epoch_ms, offset_ms)
    return when(
        local_ms.between(*_VALID_EPOCH_MS_RANGE),
        timestamp_add("MILLISECOND", local_ms, expr(EPOCH)),
    )


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or an empty array if the bounds are reversed or null."""
    return when(start <= end, sequence(start, end)).otherwise(
        array().cast("array<date>")
    )
