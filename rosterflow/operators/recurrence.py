"""Parse and expand recurring events using a common subset of RFC 5545.

Rules support FREQ (DAILY, WEEKLY, MONTHLY or YEARLY), INTERVAL, COUNT, UNTIL and, if weekly, plain BYDAY.
Expansion skips directly to the periods that overlap the requested range, so older series generate no extra rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    month,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    upper,
    weekday,
    when,
    year,
)

from rosterflow.functions.arrays import array_length
from rosterflow.functions.text import full_match, null_if_empty
from rosterflow.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    parse_compact_utc,
    utc_date,
)
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.feeds.filters import filter_time_range
from rosterflow.operators.ordering import Descending, first_per_key
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

WEEKDAYS = ("MO", "TU", "WE", "TH", "FR", "SA", "SU")

_OCCURRENCE_KEY = ["entry_id", "original_start"]
_WEEKDAY_PATTERN = f"(?:{'|'.join(WEEKDAYS)})"
_RULE_PART_PATTERN = rf"FREQ=(?:DAILY|WEEKLY|MONTHLY|YEARLY)|(?:INTERVAL|COUNT)=0*[1-9]\d*|UNTIL=\w+|BYDAY={_WEEKDAY_PATTERN}(?:,{_WEEKDAY_PATTERN})*+"
_REPEATED_PART_PATTERN = r"(?:\A|;)(\w+)=.*;\1="
# Properties that affect a series' schedule. All other lines are ignored.
_TIMING_LINE_PATTERN = (
    r"(?:\A|\n)(?:DTSTART|DTEND|DURATION|RRULE|RDATE|EXRULE|EXDATE)[:;]"
)
# Exceeds the number of days in years 1 to 9999, so INTERVAL and COUNT can safely be clamped to this value.
_UNREACHABLE = 4_000_000


def parse_series(events: DataFrame) -> DataFrame:
    """Return recurring events with their recurrence parsed into columns, and an ``error`` if it cannot be expanded."""

    def extract_property(name: str) -> Column:
        return regexp_extract(
            "unfolded", rf"(?:\A|\n){name}(?:;VALUE=DATE-TIME)?:([^\r\n]*)", 1
        )

    def extract_rule_part(name: str) -> Column:
        return null_if_empty(regexp_extract("rule", rf"(?:\A|;){name}=([^;]*)", 1))

    def parse_int_part(name: str) -> Column:
        return when(
            extract_rule_part(name).isNotNull(),
            least(extract_rule_part(name).try_cast("int"), lit(_UNREACHABLE)),
        )

    recurring = events.select("entry_id", "event.recurrence").filter(
        col("recurrence").isNotNull()
    )
    unfolded = with_columns_once(
        recurring, unfolded=upper(regexp_replace("recurrence", r"\r?\n[ \t]", ""))
    )
    properties = with_columns_once(
        unfolded,
        start_text=extract_property("DTSTART"),
        end_text=extract_property("DTEND"),
        rule=extract_property("RRULE"),
    )
    series = with_columns_once(
        properties,
        first_start=parse_compact_utc("start_text"),
        first_end=parse_compact_utc("end_text"),
        frequency=extract_rule_part("FREQ"),
        interval=coalesce(parse_int_part("INTERVAL"), lit(1)),
        count=parse_int_part("COUNT"),
        until=parse_compact_utc(
            regexp_replace(extract_rule_part("UNTIL"), r"\A\d{8}\z", "$0T235959Z")
        ),
        weekdays=extract_rule_part("BYDAY"),
    )
    error = (
        when(
            col("first_start").isNull() | col("first_end").isNull(),
            "DTSTART and DTEND must be UTC times",
        )
        .when(
            regexp_count("unfolded", lit(_TIMING_LINE_PATTERN)) != 3,
            "only DTSTART, DTEND and RRULE may set the times, once each",
        )
        .when(
            ~full_match("rule", f"(?:(?:{_RULE_PART_PATTERN})(?:;|\\z)){{1,5}}"),
            "the rule has an unsupported or malformed part",
        )
        .when(
            col("frequency").isNull() | col("rule").rlike(_REPEATED_PART_PATTERN),
            "the rule lacks FREQ or repeats a part",
        )
        .when(
            col("rule").contains("UNTIL") & col("until").isNull(),
            "UNTIL must be a date or a UTC time",
        )
        .when(
            col("weekdays").isNotNull() & (col("frequency") != "WEEKLY"),
            "BYDAY needs a weekly rule",
        )
    )
    return with_columns_once(series, error=error).drop(
        "unfolded", "start_text", "end_text", "rule"
    )


def _months_since_year_zero(date: Column) -> Column:
    return year(date) * 12 + month(date)


def _explode_periods(series: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each series into one row per 0-based ``period`` that may overlap the range.

    A period spans ``step`` days, or ``step`` months if ``by_month`` is true. ``offsets`` lists its occurrences in
    days relative to the weekday of the first start; earlier days of the same week have negative offsets.
    """
    frequency = col("frequency")
    first_day = utc_date("first_start")
    day_offsets = [
        when(col("weekdays").contains(day), i - weekday(first_day))
        for i, day in enumerate(WEEKDAYS)
    ]
    with_steps = with_columns_once(
        series,
        first_day=first_day,
        by_month=frequency.isin("MONTHLY", "YEARLY"),
        step=col("interval")
        * when(frequency == "WEEKLY", 7).when(frequency == "YEARLY", 12).otherwise(1),
        offsets=when(col("weekdays").isNull(), lit([0])).otherwise(
            array_compact(array(*day_offsets))
        ),
    )

    def get_period_index(day: Column) -> Column:
        months = _months_since_year_zero(day) - _months_since_year_zero(
            col("first_day")
        )
        return floor(
            when(col("by_month"), months).otherwise(datediff(day, "first_day"))
            / col("step")
        ).cast("int")

    first_period = greatest(get_period_index(utc_date(start)), lit(0))
    last_period = get_period_index(date_add(utc_date(end), len(WEEKDAYS)))
    return with_steps.withColumn(
        "period",
        explode(when(first_period <= last_period, sequence(first_period, last_period))),
    )


def _planned_occurrences(series: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return ``(entry_id, original_start, planned_end)`` for occurrences scheduled to start in ``[start, end)``."""

    def get_monthly_date(period: Column) -> Column:
        """Return the period's date, or null if the month is too short. Such dates are skipped and not counted."""
        day = add_months("first_day", period * col("step"))
        return when(dayofmonth(day) == dayofmonth("first_day"), day)

    period = col("period")
    candidates = _explode_periods(series, start, end).select(
        "*", posexplode("offsets").alias("index", "offset")
    )
    days_since_start = when(
        col("by_month"), datediff(get_monthly_date(period), "first_day")
    ).otherwise(period * col("step") + col("offset"))
    may_skip_months = col("by_month") & (dayofmonth("first_day") > 28)
    valid_month_count = size(
        F.filter(sequence(lit(0), period), lambda i: get_monthly_date(i).isNotNull())
    )
    negative_offset_count = size(F.filter("offsets", lambda offset: offset < 0))
    ordinal = when(may_skip_months, valid_month_count).otherwise(
        period * size("offsets") + col("index") + 1 - negative_offset_count
    )

    def shift_timestamp(column: str) -> Column:
        return timestamp_seconds(
            unix_seconds(column) + col("days_later").cast("bigint") * SECONDS_PER_DAY
        )

    within_count = candidates.filter(col("count").isNull() | (ordinal <= col("count")))
    with_offsets = with_columns_once(within_count, days_later=days_since_start).filter(
        col("days_later") >= 0
    )
    occurrences = with_offsets.withColumns(
        {
            "original_start": shift_timestamp("first_start"),
            "planned_end": shift_timestamp("first_end"),
        }
    )
    in_range = occurrences.filter(
        (col("original_start") >= start) & (col("original_start") < end)
    )
    return in_range.filter("until IS NULL OR original_start <= until").select(
        *_OCCURRENCE_KEY, "planned_end"
    )


def expand_recurrences(
    series: DataFrame, exceptions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return occurrences originally scheduled to start in the range, with cancellations and reschedules applied.

    ``series`` is the output of :func:`parse_series`. An exception references its series by ``parent_id`` and its
    occurrence by ``event.original_start``. If an occurrence has several, the most recently updated one applies.
    """
    planned = _planned_occurrences(
        series.filter(col("error").isNull()),
        timestamp_literal(start),
        timestamp_literal(end),
    )
    return _apply_exceptions(
        planned,
        filter_time_range(_latest_exceptions(exceptions), "original_start", start, end),
    )


def effective_occurrences(
    series: DataFrame, exceptions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Expand occurrences like :func:`expand_recurrences`, but filter on the start time after rescheduling.

    An exception that moves an occurrence into the range applies only if the series' rule generates that occurrence.
    """
    series = materialize(series.filter(col("error").isNull()), "series").rows
    latest_exceptions = materialize(_latest_exceptions(exceptions), "exceptions").rows
    original_start = col("named_start")
    rescheduled = filter_time_range(
        latest_exceptions, "moved_start", start, end
    ).withColumnRenamed("original_start", "named_start")
    moved_in_keys = rescheduled.filter(
        (original_start < timestamp_literal(start))
        | (original_start >= timestamp_literal(end))
    ).select("entry_id", original_start)
    moved_in_series = lookup(moved_in_keys, series, ["entry_id"], "inner")
    moved_in = _planned_occurrences(
        moved_in_series,
        original_start,
        timestamp_micros(unix_micros(original_start) + 1),
    )
    planned = _planned_occurrences(
        series, timestamp_literal(start), timestamp_literal(end)
    ).union(moved_in)
    return filter_time_range(
        _apply_exceptions(planned, latest_exceptions), "start_time", start, end
    )


def _latest_exceptions(exceptions: DataFrame) -> DataFrame:
    overrides = exceptions.filter(
        "parent_id IS NOT NULL AND event.original_start IS NOT NULL"
    ).select(
        col("parent_id").alias("entry_id"),
        "event.original_start",
        "updated",
        col("entry_id").alias("exception_id"),
        "event.status",
        (array_length("event.times") > 0).alias("is_moved"),
        get("event.times.start_time", 0).alias("moved_start"),
        get("event.times.end_time", 0).alias("moved_end"),
    )
    return first_per_key(
        overrides, _OCCURRENCE_KEY, [Descending("updated"), Descending("exception_id")]
    )


def _apply_exceptions(planned: DataFrame, exceptions: DataFrame) -> DataFrame:
    active = planned.join(exceptions, _OCCURRENCE_KEY, "left").filter(
        ~col("status").eqNullSafe("canceled")
    )
    return active.select(
        *_OCCURRENCE_KEY,
        when(col("is_moved"), col("moved_start"))
        .otherwise(col("original_start"))
        .alias("start_time"),
        when(col("is_moved"), col("moved_end"))
        .otherwise(col("planned_end"))
        .alias("end_time"),
        col("exception_id").isNotNull().alias("is_exception"),
    )
