"""Cast columns to a target table's schema without failing the job on a malformed value."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tickmend.functions.numbers import read_double, read_integer
from tickmend.functions.times import cut_time


def convert_text(text: Column, target_type: DataType) -> Column:
    """Cast a string column to `target_type`, returning null on failure. Fractions are never rounded to integers."""
    if isinstance(target_type, IntegralType):
        return read_integer(text, target_type.simpleString())
    if isinstance(target_type, FractionalType):
        return when(read_double(text).isNotNull(), text.try_cast(target_type))
    return text if isinstance(target_type, StringType) else text.try_cast(target_type)


def normalise_for_storage(value: Column, data_type: DataType) -> Column:
    """Normalise a value for constrained tables: replace NaN with null and truncate timestamps to whole seconds."""
    if isinstance(data_type, FractionalType):
        return when(~isnan(value), value)
    return cut_time(value) if isinstance(data_type, TimestampNTZType) else value
