"""Expressions that validate hostnames and IP addresses. Only ASCII names are accepted."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, substring_index, when

from rosterflow.functions.text import (
    ColumnOrName,
    as_column,
    full_match,
    regex_char_class,
)

KNOWN_TLDS = ("com", "net", "org", "edu", "gov", "info")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_LABEL = regex_char_class(string.ascii_letters + string.digits + "-") + "{1,63}+"
# Matches a label that starts or ends with a dash, or has dashes in both the third and fourth positions.
_INVALID_DASH = r"(?:\A|\.)(?:-|[^.]{2}--)|-(?:\.|\z)"


def _ipv6_pattern() -> str:
    """Build an RFC 4291 regex: eight groups, or fewer with one ``::``. The last two may be an IPv4 address."""
    group = _HEX_GROUP
    patterns = [f"(?:{group}:){{6}}(?:{group}:{group}|{_IPV4})"]
    for num_leading in range(8):
        max_trailing = 7 - num_leading
        suffixes = [
            f"(?:{group}:){{0,{max_trailing - size}}}{end}"
            for size, end in ((1, group), (2, _IPV4))
            if size <= max_trailing
        ]
        patterns.append(f"{':'.join([group] * num_leading)}::(?:{'|'.join(suffixes)})?")
    return "|".join(patterns)


def is_ipv4(host: ColumnOrName) -> Column:
    """Return whether the host is an IPv4 address: four octets from 0 to 255, without leading zeros."""
    return full_match(host, _IPV4)


def is_ipv6(host: ColumnOrName) -> Column:
    """Return whether the host is an IPv6 address, without brackets or a zone id."""
    return as_column(host).contains(":") & full_match(host, _ipv6_pattern())


def has_valid_labels(host: ColumnOrName) -> Column:
    """Return whether every dot-separated label consists of 1 to 63 letters, digits or dashes."""
    return full_match(host, rf"{_LABEL}(?:\.{_LABEL})*+")


def dns_validation_error(
    host: ColumnOrName, tlds: Collection[str] = KNOWN_TLDS
) -> Column:
    """Validate a public DNS name. Return the first failed check ("length", "tld", "dash", "label") or null if valid."""
    host = as_column(host)
    tld = substring_index(host, ".", -1)
    is_known_tld = full_match(tld, r"\p{ASCII}*") & lower(tld).isin(
        [known_tld.lower() for known_tld in tlds]
    )
    return (
        when(~host.contains(".") | ~length(host).between(4, 254), "length")
        .when(~is_known_tld, "tld")
        .when(host.contains("-") & host.rlike(_INVALID_DASH), "dash")
        .when(~has_valid_labels(host), "label")
    )
