"""Operators for calendar event times, reminders and attendees."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    timestamp_micros,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

from rosterflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_literal,
)

# Relative reminder units, in order of precedence.
_REMINDER_SECONDS = {"days": SECONDS_PER_DAY, "hours": SECONDS_PER_HOUR, "minutes": 60}


def drop_canceled_events(events: DataFrame) -> DataFrame:
    """Filter out canceled events, keeping those with a null status."""
    return events.filter(~col("event.status").eqNullSafe("canceled"))


def flatten_event_times(events: DataFrame) -> DataFrame:
    """Explode events into one row per time, with ``time_no``, ``start_time``, ``end_time`` and ``reminders``."""
    times = events.select("*", posexplode("event.times").alias("_index", "_time"))
    return times.select(
        *events.columns, (col("_index") + 1).alias("time_no"), "_time.*"
    )


def events_in_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return event times overlapping the range, with exclusive bounds. A null end time defaults to the start time."""
    times = flatten_event_times(events).withColumn(
        "end_time", coalesce("end_time", "start_time")
    )
    return times.filter(
        (col("start_time") < timestamp_literal(end))
        & (col("end_time") > timestamp_literal(start))
    )


def flatten_reminders(events: DataFrame) -> DataFrame:
    """Return one row per reminder, with its due time and the field it was derived from (``basis``).

    If several fields are set, only the highest-precedence one is used. Offsets are never summed.
    """
    reminders = flatten_event_times(events).select(
        "entry_id",
        "time_no",
        "start_time",
        posexplode("reminders").alias("index", "reminder"),
    )
    absolute_time = col("reminder.absolute_time")
    basis = when(absolute_time.isNotNull(), "absolute_time")
    due_at = when(absolute_time.isNotNull(), absolute_time)
    for unit, seconds in _REMINDER_SECONDS.items():
        amount = col("reminder")[unit].cast("bigint")
        due_micros = try_subtract(
            unix_micros("start_time"), try_multiply(amount, lit(seconds * 1_000_000))
        )
        basis = basis.when(amount != 0, unit)
        due_at = due_at.when(amount != 0, timestamp_micros(due_micros))
    return reminders.select(
        "entry_id",
        "time_no",
        (col("index") + 1).alias("reminder_no"),
        "start_time",
        "reminder.method",
        basis.otherwise("none").alias("basis"),
        due_at.alias("due_at"),
    )


def flatten_attendees(events: DataFrame) -> DataFrame:
    """Return one row per attendee. An event with no attendees yields one row with ``attendee_no`` 0."""
    first_start = array_min("event.times.start_time").alias("first_start")
    attendees = events.select(
        "entry_id",
        "event.place",
        first_start,
        posexplode_outer("event.attendees").alias("index", "who"),
    )
    return attendees.select(
        "entry_id",
        coalesce(col("index") + 1, lit(0)).alias("attendee_no"),
        "who.email",
        "who.rel",
        col("who.status").alias("attendee_status"),
        "place",
        "first_start",
    )
