"""Jobs that query events across all calendars."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import events
from rosterflow.operators.changes import union_all
from rosterflow.operators.feeds.filters import filter_time_range
from rosterflow.operators.recurrence import (
    expand_recurrences,
    effective_occurrences,
    parse_series,
)
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.plans.defaults import NOW
from rosterflow.sources.tables import read_entries
from rosterflow.storage.scratch import materialize
from rosterflow.storage.state import publish_with_quarantine


def events_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 8, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 22, tzinfo=UTC),
) -> DataFrame:
    """Return event times that overlap a range, excluding canceled events. Recurrences are not expanded."""
    overlapping = events.events_in_range(
        events.drop_canceled_events(read_entries(spark, data_dir, "event")), start, end
    )
    return overlapping.select(
        "entry_id", "time_no", "owner", "title", "start_time", "end_time"
    )


def event_occurrences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Expand recurring events into occurrences within a range, accounting for cancellations and rescheduling.

    Writes parsed rules to the ``series`` table, and rules that cannot be expanded to ``quarantine``.
    """
    entries = read_entries(spark, data_dir)
    parsed = parse_series(events.drop_canceled_events(entries))
    published = publish_with_quarantine(
        output_dir, parsed, "series", parsed.columns, ["entry_id", "recurrence"]
    )
    return expand_recurrences(published.read("series"), entries, start, end)


def upcoming_events(
    spark: SparkSession, data_dir: str, now: datetime = NOW, days: int = 30
) -> DataFrame:
    """Return each owner's one-off events and recurring occurrences for the next ``days`` days, numbered by start time.

    Rescheduled occurrences are filtered on their current start time rather than their original one.
    """
    entries = read_entries(spark, data_dir, "event")
    end = now + timedelta(days)
    active_events = events.drop_canceled_events(entries)
    one_offs = events.flatten_event_times(
        active_events.filter("event.recurrence IS NULL AND parent_id IS NULL")
    )
    owners = active_events.select("entry_id", "owner")
    occurrences = effective_occurrences(
        parse_series(active_events), entries, now, end
    ).join(owners, "entry_id")
    columns = ("owner", "entry_id", "start_time", "end_time")
    all_events = union_all(
        one_offs.select(*columns), occurrences.select(*columns, "original_start")
    ).distinct()
    agenda = materialize(
        filter_time_range(all_events, "start_time", now, end), "agenda"
    ).rows
    return with_running(
        agenda,
        ["owner"],
        ["start_time", "entry_id", "original_start", "end_time"],
        item_no=running_row_number(),
    )


def event_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reminders for each event time, with their due timestamps."""
    return events.flatten_reminders(read_entries(spark, data_dir, "event"))


def event_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's attendees with its location and start time, including events with no attendees."""
    return events.flatten_attendees(read_entries(spark, data_dir, "event"))
