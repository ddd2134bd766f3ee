"""String expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    when,
)

ColumnOrName = Column | str

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"

# Sentinel strings that the contact database uses, besides null, for missing values. Whitespace counts as a value.
PLACEHOLDERS = ("", "0")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_if_placeholder(text: ColumnOrName) -> Column:
    """Replace placeholder values with null."""
    text = as_column(text)
    return when(~text.isin(*PLACEHOLDERS), text)


def trim_ascii(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regex matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def regex_char_class(characters: Iterable[str]) -> str:
    """Build a regex character class listing each character, which Java matches several times faster than ranges."""
    return f"[{re.escape(''.join(characters))}]"


def substring_after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or null if the separator is absent."""
    return when(
        as_column(text).contains(separator), substring_index(text, separator, -1)
    )


def split_at_first(text: ColumnOrName, separator: str) -> tuple[Column, Column]:
    """Split at the first separator into ``(prefix, suffix)``. The suffix is empty if the separator is absent."""
    prefix = substring_index(text, separator, 1)
    return prefix, substr(text, length(prefix) + len(separator) + 1)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_decimal(text: ColumnOrName, signed: bool = True) -> Column:
    """Parse a plain decimal as a double. Return null for exponents, thousands separators and any other input."""
    pattern = ("-?" if signed else "") + r"[0-9]+(\.[0-9]+)?"
    return when(full_match(text, pattern), as_column(text).try_cast("double"))


def parse_unsigned_integer(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits, which always fits in a bigint. Return null for any other input."""
    return when(full_match(text, "[0-9]{1,18}"), as_column(text).try_cast("bigint"))


def spaced_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words, each padded with its own leading and trailing space.

    A word is a sequence of Unicode letters and decimal digits. The padding lets a substring search match whole
    words and phrases without adjacent matches overlapping.
    """
    padded = concat_ws(" ", lit(""), text, lit(""))
    return lower(regexp_replace(padded, r"[^\p{L}\p{Nd}]+", "  "))
