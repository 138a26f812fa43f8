"""Column expressions for entire JSON and CSV documents stored in a string column.

Spark's CSV reader maps columns by position across files, which silently swaps values when a file's
header has drifted. These expressions parse each document independently, so columns can be mapped by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    length,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*(?:""[^"]*)*+'
_CELL = rf'(?>(?:"{_QUOTED_TEXT}"?)?[^,\r\n]*)'
_RECORD = rf"(?=[^\r\n\uFEFF]){_CELL}(?:,{_CELL})*+"
# Cells that `normalize_csv_cell` leaves unchanged: unquoted, or one pair of quotes around text containing a comma.
WELL_FORMED_CELL = '"[^",]*+,[^"]*+"|[^",]*+'


def is_complete_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value. `from_json` alone would partially parse a truncated document."""
    wrapped = concat(
        lit('{"document":'), coalesce(text, lit("")), lit(',"complete":true}')
    )
    options = {"columnNameOfCorruptRecord": "torn", "allowSingleQuotes": "false"}
    parsed = from_json(wrapped, "complete boolean, torn string", options)
    return parsed.eqNullSafe(expr("struct(true AS complete, string(NULL) AS torn)"))


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Blank lines are skipped and quoted line breaks do not end a record."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_csv_cells(record: Column) -> Column:
    """Split a CSV record into cells, preserving their quotes."""
    quoted_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Return a CSV cell's unquoted text, or null if it is empty."""
    quoted_cell_pattern = f'^"({_QUOTED_TEXT})"?([^,]*+)'
    unescaped = replace(
        regexp_extract(cell, quoted_cell_pattern, 1), lit('""'), lit('"')
    )
    return (
        when(~cell.startswith('"'), when(cell != "", cell))
        .when(cell.isin('"', '""'), None)
        .when(
            locate('"', cell, 2) == length(cell), cell.substr(lit(2), length(cell) - 2)
        )
        .otherwise(concat(unescaped, regexp_extract(cell, quoted_cell_pattern, 2)))
    )


def quote_csv_cell(text: Column) -> Column:
    """Format text as a CSV cell, quoting only when needed. Null becomes an empty cell."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def normalize_csv_cell(cell: Column) -> Column:
    """Requote a cell so that all CSV readers parse the same text, even if it had stray or unclosed quotes."""
    return when(cell.contains('"'), quote_csv_cell(unquote(cell))).otherwise(cell)


def csv_header(text: Column) -> Column:
    """Return the column names of a CSV document, with null for unnamed columns."""
    return transform(split_csv_cells(regexp_extract(text, _RECORD, 0)), unquote)


def csv_first_record(text: Column) -> Column:
    """Return the first record after the header, or '' if there is none."""
    return regexp_extract(text, rf"\A[\r\n\uFEFF]*+{_RECORD}[\r\n]++({_RECORD})", 1)
