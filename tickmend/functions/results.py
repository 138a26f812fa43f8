"""Parsers for result strings: a member's recent form and its finishing margin."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    btrim,
    coalesce,
    create_map,
    date_sub,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split_part,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

# Places are capped at this value, and 0 (unplaced) maps to one place worse.
_WORST_PLACE = 7
# Letters used instead of a place when a start ended without a result.
_NO_RESULT_LETTERS = "DTAJ"
# Results are included from the calendar year that contains the date this many days before the event.
_FORM_LOOKBACK_DAYS = 360

# Margin components: lengths such as `2 L` or `1.5L`, and a fraction such as `3/4`.
_LENGTHS_PATTERN = r"(?U)(?<![0-9])([0-9]++(?:\.[0-9]++)?)\s*+L"
_FRACTION_PATTERN = r"(?U)(?<![0-9])([0-9]++)/([0-9]++)"


def map_lookup(mapping: Mapping[str, float], key: Column) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def _truncate_old_form(text: Column, event_date: Column) -> Column:
    """Truncate the text at the first year marker, such as `(22)`, before the lookback window for `event_date`."""
    min_year = year(date_sub(event_date, _FORM_LOOKBACK_DAYS))

    def is_stale(marker: Column) -> Column:
        short_year = btrim(marker, lit("()")).try_cast("int")
        return short_year < min_year - when(short_year < 50, 2000).otherwise(1900)

    first_stale_marker = get(
        F.filter(regexp_extract_all(text, lit(r"\([0-9]++\)"), 0), is_stale), 0
    )
    return coalesce(split_part(text, first_stale_marker, lit(1)), text)


def parse_recent_results(
    text: Column,
    event_date: Column,
    categories: Mapping[str, int],
    placeholder: int,
    limit: int,
) -> Column:
    """Parse a form string such as `3a0pDa(23)11j` into up to `limit` (place, category_code) structs, newest first."""
    text = _truncate_old_form(coalesce(text, lit("")), event_date)
    for pattern, replacement in (
        (rf"(?<![0-9])(?:[1-9][0-9]++|[{_WORST_PLACE}-9])", _WORST_PLACE),
        (r"(?<![0-9])0(?![0-9])", _WORST_PLACE + 1),
        (f"[{_NO_RESULT_LETTERS}]", placeholder),
        # Preserve an unclosed parenthesis. Consuming the rest of the text with it keeps matching linear-time.
        (r"\([^)]*+\)|(\([^)]*+\z)", "$1"),
    ):
        text = regexp_replace(text, pattern, str(replacement))
    category_letters = "".join(categories)
    tokens = regexp_extract_all(
        text, lit(rf"(?<![0-9])[0-9]++[{re.escape(category_letters)}]"), 0
    )
    return transform(
        F.slice(tokens, 1, limit),
        lambda token: struct(
            btrim(token, lit(category_letters)).try_cast("int").alias("place"),
            map_lookup(categories, right(token, lit(1))).alias("category_code"),
        ),
    )


def filter_by_category(results: Column, category_code: Column) -> Column:
    """Filter an array of results to one category, preserving order."""
    return F.filter(results, lambda result: result["category_code"] == category_code)


def mean_place(results: Column) -> Column:
    """Return the mean place of an array of results, or null if it is empty."""
    places = array_compact(results["place"])
    return try_divide(
        aggregate(places, lit(0.0), lambda acc, place: acc + place), size(places)
    )


def parse_margin_lengths(text: Column, labels: Mapping[str, float]) -> Column:
    """Parse a margin into lengths, trying known labels and then the formats `2 L 1/2`, `3/4 L` and `1.5L` in order."""

    def extract_number(pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group).try_cast("double")

    mixed_pattern = rf"{_LENGTHS_PATTERN}\s++{_FRACTION_PATTERN}"
    fraction_pattern = rf"{_FRACTION_PATTERN}\s*+L"
    fractional_part = coalesce(
        try_divide(extract_number(mixed_pattern, 2), extract_number(mixed_pattern, 3)),
        lit(0.0),
    )
    parsed_margin = (
        when(
            text.rlike(mixed_pattern),
            extract_number(mixed_pattern, 1) + fractional_part,
        )
        .when(
            text.rlike(fraction_pattern),
            try_divide(
                extract_number(fraction_pattern, 1), extract_number(fraction_pattern, 2)
            ),
        )
        .otherwise(extract_number(_LENGTHS_PATTERN, 1))
    )
    return (
        coalesce(map_lookup(labels, text), parsed_margin) if labels else parsed_margin
    )
