"""Expressions that serialize values to XML so that they round-trip through a parser unchanged.

Spark's ``to_xml`` cannot guarantee this because it indents its output and leaves carriage returns unescaped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.functions.text import (
    ColumnOrName,
    as_column,
    full_match,
    regex_char_class,
)

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# Escape "&" first because the other escapes contain it. Whitespace is escaped so that parsers do not normalize it.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ATTRIBUTE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;", "\n": "&#10;", "\t": "&#9;"}


def strip_invalid_xml_chars(value: ColumnOrName) -> Column:
    """Remove characters that are invalid in XML."""
    return regexp_replace(value, _INVALID_XML_CHARS, "")


def _escape(value: ColumnOrName, escapes: dict[str, str]) -> Column:
    rules = typed_literal(list(escapes.items()), "array<array<string>>")
    escaped = aggregate(
        rules,
        strip_invalid_xml_chars(value),
        lambda text, rule: replace(text, rule[0], rule[1]),
    )
    # Fast path: most values need no escaping, which a single regex match can detect.
    safe_chars = regex_char_class(
        character for character in map(chr, range(32, 127)) if character not in escapes
    )
    return when(full_match(value, f"{safe_chars}*+"), as_column(value)).otherwise(
        escaped
    )


def escape_text(value: ColumnOrName) -> Column:
    """Escape a string for use as text content in :func:`element`."""
    return _escape(value, _TEXT_ESCAPES)


def attribute(name: str, value: ColumnOrName) -> Column:
    """Build an attribute for :func:`element`. A null value returns null, so the attribute is omitted."""
    return concat(lit(f' {name}="'), _escape(value, _ATTRIBUTE_ESCAPES), lit('"'))


def text_element(name: str, value: ColumnOrName) -> Column:
    """Build a text-only element. A null value returns null, so the element is omitted."""
    return concat(lit(f"<{name}>"), escape_text(value), lit(f"</{name}>"))


def element(name: str, attributes: list[Column], *children: Column) -> Column:
    """Build an element with the given attributes and children. A child may be an array of elements."""
    return concat_ws(
        "", lit(f"<{name}"), *attributes, lit(">"), *children, lit(f"</{name}>")
    )
