"""Expressions that parse, validate and rewrite URLs.

Spark's ``parse_url`` cannot parse malformed URLs. These expressions tolerate them so the invalid part can be reported.
"""

import string
from collections.abc import Collection, Mapping
from urllib.parse import quote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    url_encode,
    when,
)

from rosterflow.functions.arrays import typed_literal, deduplicate_by_key
from rosterflow.functions.hosts import has_valid_labels
from rosterflow.functions.text import (
    ColumnOrName,
    as_column,
    full_match,
    null_if_empty,
    regex_char_class,
    split_at_first,
)

URL_PARTS = ("user_info", "host", "port", "path", "query", "fragment")

# The unreserved and reserved characters from RFC 2396, plus the brackets from RFC 2732.
_ALLOWED_CHARS = regex_char_class(
    string.ascii_letters + string.digits + "-_.!~*'()[];/?:@&=+$,"
)


def is_web_url(url: ColumnOrName) -> Column:
    """Return whether the URL starts with ``http://`` or ``https://`` (case-insensitive)."""
    return as_column(url).rlike(r"\A(?i:https?)://")


def is_invalid_part(value: ColumnOrName, part: str) -> Column:
    """Return whether the value is invalid for the given URL part. Only the host is required."""
    value = as_column(value)
    if part == "host":
        return value.isNull() | ~has_valid_labels(value)
    if part == "port":
        return ~(
            full_match(value, "0*[0-9]{1,5}") & value.try_cast("int").between(1, 65_535)
        )
    return ~full_match(value, rf"(?:{_ALLOWED_CHARS}++|%\p{{XDigit}}{{2}})*+")


def _normalize_form_encoding(text: Column) -> Column:
    """Canonicalize a form-encoded string without decoding its bytes into characters."""
    encoded_bytes = typed_literal(
        [_form_encode(bytes([byte])) for byte in range(256)], "array<string>"
    )

    def normalize_token(token: Column) -> Column:
        byte = conv(token.substr(2, 2), 16, 10).cast("int")
        return (
            when(token.like(r"\%__"), get(encoded_bytes, byte))
            .when(token == "+", token)
            .when(token == "*", "%2A")
            .otherwise(url_encode(token))
        )

    tokens = regexp_extract_all(text, lit(r"(?s)%[0-9A-Fa-f]{2}|[^%+*]+|."), 0)
    return when(full_match(text, r"[\w.+-]*"), text).otherwise(
        array_join(transform(tokens, normalize_token), "")
    )


def _form_encode(text: str | bytes) -> str:
    """Form-encode a value: keep ASCII letters, digits and ``-_.``; write spaces as ``+`` and other bytes as ``%XX``."""
    return quote_plus(text).replace("~", "%7E")


def parse_query_params(url: ColumnOrName) -> Column:
    """Parse the query string into ordered, canonically encoded ``struct<key, value>`` pairs, skipping empty keys."""

    def parse_param(raw_param: Column) -> Column:
        key, value = split_at_first(raw_param, "=")
        return struct(
            _normalize_form_encoding(key).alias("key"),
            _normalize_form_encoding(value).alias("value"),
        )

    raw_params = split(regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&")
    return transform(
        F.filter(raw_params, lambda raw_param: raw_param.rlike(r"\A[^=]")), parse_param
    )


def update_query_params(
    params: Column, new_params: Mapping[str, str], drop_keys: Collection[str]
) -> Column:
    """Remove the query parameters listed in ``drop_keys``, then append ``new_params``."""
    updated = F.filter(
        params,
        lambda param: ~param["key"].isin([_form_encode(key) for key in drop_keys]),
    )
    for key, value in new_params.items():
        updated = array_append(
            updated,
            struct(
                lit(_form_encode(key)).alias("key"),
                lit(_form_encode(value)).alias("value"),
            ),
        )
    return updated


def with_query(url: ColumnOrName, params: ColumnOrName) -> Column:
    """Replace the URL's query string with ``params``. A duplicate key keeps its first position and its last value."""
    param_strings = transform(
        deduplicate_by_key(params, "key"),
        lambda param: concat_ws("=", param["key"], param["value"]),
    )
    query = null_if_empty(array_join(param_strings, "&"))
    base_url, fragment = regexp_extract(url, r"\A[^?#]*", 0), regexp_extract(
        url, "(?s)#.*", 0
    )
    return concat(concat_ws("?", base_url, query), fragment)
