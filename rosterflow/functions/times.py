"""Timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from rosterflow.functions.arrays import let
from rosterflow.functions.text import ColumnOrName, as_column, full_match

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The range of epoch seconds representable with a four-digit year.
MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_RFC3339 = rf"(?!0000){_DATE}[Tt]{_HOUR}:[0-5]\d:([0-5]\d|60)(\.\d+)?([Zz]|[+-]{_HOUR}:[0-5]\d)"
# The format feeds accept without conversion: an RFC 3339 date or timestamp with optional separators.
_FEED_DATE = r"\d{4}-?\d\d-?\d\d([Tt]\d\d:?\d\d:?\d\d(\.\d+)?([Zz]|[+-]\d\d:?\d\d))?"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_rfc3339(timestamp: ColumnOrName) -> Column:
    """The timestamp written like ``2024-01-05T10:11:12+00:00``, with a fraction only if it has one."""
    timestamp_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(
        replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("+00:00")
    )


def parse_rfc3339(text: ColumnOrName) -> Column:
    """Parse an RFC 3339 timestamp. Return null for other formats and invalid calendar dates.

    Unlike a cast, this accepts offsets over 18 hours and leap seconds. A leap second maps to the following second.
    """

    def parse(valid_text: Column) -> Column:
        def parse_two_digits(start: int) -> Column:
            return substring(valid_text, start, 2).cast("bigint")

        minute_start_micros = unix_micros(
            concat(substring(valid_text, 1, 16), lit(":00Z")).try_cast("timestamp")
        )
        fraction_micros = rpad(regexp_extract(valid_text, r"\.(\d+)", 1), 6, "0").cast(
            "bigint"
        )
        sign = when(substring(valid_text, -6, 1) == "-", -1).otherwise(1)
        utc_offset_seconds = when(valid_text.endswith("Z"), 0).otherwise(
            sign * (parse_two_digits(-5) * SECONDS_PER_HOUR + parse_two_digits(-2) * 60)
        )
        return timestamp_micros(
            minute_start_micros
            + (parse_two_digits(18) - utc_offset_seconds) * 1_000_000
            + fraction_micros
        )

    return let(when(full_match(text, _RFC3339), upper(text)), parse)


def parse_compact_utc(text: ColumnOrName) -> Column:
    """Parse a compact UTC timestamp such as ``20240108T090000Z``. Return null for any other input."""
    rfc3339_text = regexp_replace(
        text, r"(\d{4})(\d\d)(\d\dT\d\d)(\d\d)", "$1-$2-$3:$4:"
    )
    return when(full_match(text, r"\d{8}T\d{6}Z"), parse_rfc3339(rfc3339_text))


def is_epoch_seconds(text: ColumnOrName) -> Column:
    """Return whether the string contains only digits, which feeds interpret as epoch seconds."""
    return full_match(text, r"\d+")


def is_feed_date(text: ColumnOrName) -> Column:
    """Return whether feeds accept the string without conversion. Checks the format only, not that the date exists."""
    return full_match(text, _FEED_DATE)


def parse_date_to_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse a date string into epoch seconds. Return null for unsupported formats.

    Supported formats are ``2024-01-05 10:11:12`` (or with ``T``), ``01/05/2024`` (month first) and the email
    header format ``05 Jan 2024 10:11:12 +0100``. The first two are interpreted as UTC.
    """
    text = as_column(text)
    is_email_date = full_match(
        text, rf"\d\d ({'|'.join(MONTHS)}) \d{{4}} {_TIME} [+-]{_HOUR}[0-5]\d"
    )
    month = array_position(lit(list(MONTHS)), text.substr(4, 3))
    email_rfc3339 = format_string(
        "%s-%02d-%sT%sZ",
        text.substr(8, 4),
        month,
        text.substr(1, 2),
        text.substr(13, 8),
    )
    rfc3339_text = (
        when(
            full_match(text, f"{_DATE}[ T]{_TIME}"),
            concat(translate(text, " ", "T"), lit("Z")),
        )
        .when(
            full_match(text, r"\d\d/\d\d/\d{4}"),
            regexp_replace(text, "(..)/(..)/(.+)", "$3-$1-$2T00:00:00Z"),
        )
        .when(is_email_date, email_rfc3339)
    )
    abs_offset = (
        text.substr(23, 2).try_cast("int") * SECONDS_PER_HOUR
        + text.substr(25, 2).try_cast("int") * 60
    )
    utc_offset_seconds = (
        when(~is_email_date, 0)
        .when(text.substr(22, 1) == "+", abs_offset)
        .otherwise(-abs_offset)
    )
    return unix_seconds(parse_rfc3339(rfc3339_text)) - utc_offset_seconds
