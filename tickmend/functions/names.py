"""Match keys for party names, so that `Mr John Smith (FR)` and `J. Smith` are one party: `J SMITH`."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, split, upper, when

MAX_PARTIES = 4

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_WORD = r"[\p{L}\p{N}_]"


def _with_word_boundaries(pattern: str) -> str:
    """Wrap `pattern` in Unicode word boundaries. The leading lookahead avoids the lookbehind at most positions."""
    return rf"(?={pattern})(?<!{_WORD}){pattern}(?!{_WORD})"


# (pattern, replacement) pairs. Only the first word of a parenthesized remark is removed. Paired initials such as A&B
# are dropped because they do not identify a party.
_REMARK_AND_PAIR_REWRITES = [
    (r"(?=\()|(?<=\))", " "),
    (rf"\({_NOT_SPACE}*+{_SPACE}", ""),
    (_with_word_boundaries("[A-Z]&[A-Z]"), ""),
]
_FIRST_NAME = r"(^|// )([A-Z0-9])[A-Z0-9]*+(?= [A-Z0-9])"


def _build_rewrite_rules(stop_word_pattern: str) -> list[tuple[str, str]]:
    """Return the ordered (pattern, replacement) pairs to apply after `_REMARK_AND_PAIR_REWRITES`."""
    return [
        # Remove non-identifying tokens: titles, legal forms and standalone digits.
        (
            rf"(?={stop_word_pattern})(?<=^|{_SPACE}|//)(?:{stop_word_pattern})(?=\z|{_SPACE}|//)",
            "",
        ),
        (_with_word_boundaries(r"\p{Nd}"), ""),
        # Normalize party separators and put single spaces between runs of letters or digits. The range
        # `/-9` covers the slash and the digits; Java 17 matches it many times faster than a class that lists both.
        (rf"[,/&]|{_with_word_boundaries('AND')}", " // "),
        (r"[^A-Z/-9]+|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Z])", " "),
        (r"^ ?[0-9]++| [0-9](?![0-9])| \z", ""),
        (r"^ ?(?:// ?)?|(?: ?//){1,2}\z", ""),
    ]


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return text


def standardize_name(name: Column, stop_words: Sequence[str]) -> Column:
    """Return the match key for a value naming one or more parties, joined by ` // `. Null becomes ''.

    First names are shortened to initials. A fast path skips the other rewrites when they cannot change the value.
    """
    stop_word_pattern = (
        "|".join(re.escape(word.upper()) for word in stop_words) or "(?!)"
    )
    fast_path_pattern = (
        rf"\A(?:(?!(?:{stop_word_pattern}|AND)(?: |\z))[A-Z]++(?: (?!\z)|\z))*+\z"
    )
    text = upper(coalesce(name, lit("")))
    stripped = when(
        text.rlike("[()&]"), _apply_rewrites(text, _REMARK_AND_PAIR_REWRITES)
    ).otherwise(text)
    normalized = when(text.rlike(fast_path_pattern), text).otherwise(
        _apply_rewrites(stripped, _build_rewrite_rules(stop_word_pattern))
    )
    return regexp_replace(normalized, _FIRST_NAME, "$1$2")


def party_slots(key: Column) -> Column:
    """Split a match key into its first four parties. Empty slots keep their position."""
    return F.slice(split(key, " ?// ?"), 1, MAX_PARTIES)
