"""Numeric parsing for feed text, and rounding rules for published rates and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, floor, lit, rint, translate, when

_NUMBER_PATTERN = (
    r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?\s*+\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def read_double(text: Column) -> Column:
    """Parse a finite number that uses a decimal point, or return null."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def read_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer that fits `data_type`, or return null: `3.0` becomes 3, but `2.5` becomes null."""
    decimal_value = text.try_cast("decimal(38,18)")
    return (
        when(text.rlike(r"^[0-9]{1,18}\z"), text.cast("bigint"))
        .when(
            text.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        )
        .try_cast(data_type)
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite number that uses a decimal point or a decimal comma, or return null."""
    return read_double(translate(text, ",", "."))


def whole_units(cents: Column) -> Column:
    """Convert cents to whole currency units, rounding half to even.

    Rounding to six decimals first prevents floating-point error from affecting how ties are rounded.
    """
    return rint(rint(cents / 100 * 1e6) / 1e6).try_cast("bigint")


def _integer_part(number: Column) -> Column:
    return number - number % 1


def live_rate(rate: Column) -> Column:
    """Round a rate down as displayed while the pool is open: to one decimal below 10, otherwise to an integer."""
    rate = finite_or_null(rate)
    floored_to_tenths = floor(rate.try_cast("decimal(37,20)"), lit(1)).cast("double")
    return when(rate >= 10, _integer_part(rate)).otherwise(
        coalesce(floored_to_tenths, rate)
    )


def final_rate(rate: Column) -> Column:
    """Round a rate for payout: to one decimal, half to even. Non-positive rates are truncated to an integer."""
    rate = finite_or_null(rate)
    return when(rate > 0, bround(rate, 1)).otherwise(_integer_part(rate))


def floor_cents(cents: Column) -> Column:
    """Round positive cents down to a multiple of 100, leaving other values unchanged."""
    return when(cents > 0, cents - cents % 100).otherwise(cents)
