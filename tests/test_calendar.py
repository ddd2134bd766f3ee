"""Test recurring events against an independent implementation of RFC 5545."""

import re
from datetime import UTC, datetime
from itertools import groupby

from dateutil.rrule import rrulestr

from rosterflow.plans.calendar.events import event_occurrences, upcoming_events
from rosterflow.storage.state import JobState
from tests.support import rows
from tests.support.tables import assert_same_rows, at, read_rows, collect_sorted_tuples

START, END = at("2024-01-01"), at("2024-04-01")
RRULE_PART_PATTERNS = {
    "FREQ": "DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": "0*[1-9][0-9]*",
    "COUNT": "0*[1-9][0-9]*",
    "UNTIL": "[0-9]{8}T[0-9]{6}Z",
    "BYDAY": "(,?(MO|TU|WE|TH|FR|SA|SU))+",
}


def expand_recurrence(recurrence, since, until):
    """Return ``(start, end)`` for each occurrence starting in ``[since, until)``, or None if unsupported."""
    try:
        properties = dict(
            line.split(":", 1) for line in recurrence.upper().splitlines()
        )
        dtstart, dtend = (
            datetime.strptime(properties[name], "%Y%m%dT%H%M%SZ").replace(tzinfo=UTC)
            for name in ("DTSTART", "DTEND")
        )
        parts = dict(part.split("=") for part in properties["RRULE"].split(";"))
        if len(parts) <= properties["RRULE"].count(";") or (
            "BYDAY" in parts and parts["FREQ"] != "WEEKLY"
        ):
            return None
        if not all(
            re.fullmatch(RRULE_PART_PATTERNS[name], parts[name])
            for name in (*parts, "FREQ")
        ):
            return None
        starts = rrulestr(properties["RRULE"], dtstart=dtstart).between(
            since, until, inc=True
        )
    except (KeyError, ValueError):
        return None
    return [(start, start + (dtend - dtstart)) for start in starts if start < until]


def compute_expected_occurrences(data_dir, since=START, until=END):
    """Return the expected occurrences of all series and the entry IDs of unsupported series."""
    events = [entry for entry in read_rows(data_dir, "feed_entries") if entry["event"]]
    events.sort(key=lambda entry: (entry["updated"], entry["entry_id"]))
    exceptions = {
        (entry["parent_id"], entry["event"]["original_start"]): entry["event"]
        for entry in events
    }
    expected, unsupported = [], []
    for series in events:
        if (
            series["event"]["recurrence"] is None
            or series["event"]["status"] == "canceled"
        ):
            continue
        occurrences = expand_recurrence(series["event"]["recurrence"], since, until)
        if occurrences is None:
            unsupported.append((series["entry_id"],))
        for start, end in occurrences or []:
            exception, effective_times = exceptions.get((series["entry_id"], start)), (
                start,
                end,
            )
            if exception and exception["status"] == "canceled":
                continue
            if exception and exception["times"]:
                effective_times = [
                    (exception["times"][0] or {}).get(field)
                    for field in ("start_time", "end_time")
                ]
            expected.append(
                (series["entry_id"], start, *effective_times, exception is not None)
            )
    return expected, unsupported


def test_occurrences_match_reference(spark, data_dir, tmp_path):
    expected, unsupported = compute_expected_occurrences(data_dir)
    assert_same_rows(event_occurrences(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(
        JobState(spark, tmp_path).read("quarantine").select("entry_id"), unsupported
    )


def test_agenda_merges_single_and_recurring_events(spark, data_dir):
    entries = {
        entry["entry_id"]: entry
        for entry in read_rows(data_dir, "feed_entries")
        if entry["event"]
    }
    wide_range_occurrences, _ = compute_expected_occurrences(
        data_dir, at("2022-01-01"), at("2026-01-01")
    )
    times = {
        (entry_id, start, end, original_start)
        for entry_id, original_start, start, end, _ in wide_range_occurrences
    }
    for entry_id, entry in entries.items():
        event = entry["event"]
        if (
            event["status"] != "canceled"
            and event["recurrence"] is None
            and entry["parent_id"] is None
        ):
            times |= {
                (entry_id, time["start_time"], time["end_time"], None)
                for time in event["times"] or []
                if time
            }
    expected = [
        (entries[time[0]]["owner"], *time)
        for time in times
        if time[1] and START <= time[1] < END
    ]

    agenda_df = upcoming_events(spark, data_dir, START, (END - START).days)
    assert_same_rows(agenda_df.drop("item_no"), expected)
    for _, items in groupby(
        collect_sorted_tuples(agenda_df, "owner", "start_time", "item_no"),
        key=lambda item: item[0],
    ):
        assert all(
            item_no == position for position, (_, _, item_no) in enumerate(items, 1)
        )


def test_latest_exception_applies_and_until_date_is_inclusive(spark, make_tables):
    def make_exception(entry_id, day, updated, **event):
        event["original_start"] = at(f"2024-01-0{day}T09:00")
        return {
            "entry_id": entry_id,
            "parent_id": "series",
            "updated": at(updated),
            "event": event,
        }

    recurrence = "DTSTART:20240101T090000Z\nDTEND:20240101T100000Z\nRRULE:FREQ=DAILY;UNTIL=20240104"
    entries = [
        {"entry_id": "series", "event": {"recurrence": recurrence}},
        {
            "entry_id": "with exclusions",
            "event": {"recurrence": recurrence + "\nEXDATE:20240102T090000Z"},
        },
        make_exception("a", 1, "2023-12-01", status="canceled"),
        make_exception("b", 2, "2023-12-02", times=[{"start_time": at("2024-06-01")}]),
        make_exception("c", 2, "2023-12-01", status="canceled"),
        make_exception("d", 3, "2023-12-01", status="canceled"),
        make_exception("e", 3, "2023-12-01", times=[]),
    ]
    assert collect_sorted_tuples(
        event_occurrences(spark, make_tables(feed_entries=entries))
    ) == [
        ("series", at("2024-01-02T09:00"), at("2024-06-01"), None, True),
        (
            "series",
            at("2024-01-03T09:00"),
            at("2024-01-03T09:00"),
            at("2024-01-03T10:00"),
            True,
        ),
        (
            "series",
            at("2024-01-04T09:00"),
            at("2024-01-04T09:00"),
            at("2024-01-04T10:00"),
            False,
        ),
    ]


def test_agenda_includes_only_valid_occurrences_rescheduled_into_range(
    spark, make_tables
):
    def make_rescheduled(entry_id, original_start, new_start, **values):
        event = {
            "original_start": at(original_start),
            "times": [{"start_time": at(new_start)}],
        }
        return rows.entry(entry_id, "event", parent_id="series", event=event, **values)

    recurrence = (
        "DTSTART:20240102T090000Z\nDTEND:20240102T100000Z\nRRULE:FREQ=WEEKLY;COUNT=6"
    )
    entries = [
        rows.entry("series", "event", event={"recurrence": recurrence}),
        make_rescheduled("in", "2024-01-30T09:00", "2024-02-05"),
        make_rescheduled("out", "2024-02-06T09:00", "2024-01-31"),
        make_rescheduled("not a Tuesday", "2024-01-29T09:00", "2024-02-07"),
        make_rescheduled("beyond the count", "2024-04-02T09:00", "2024-02-08"),
        make_rescheduled("in at first", "2024-01-23T09:00", "2024-02-09"),
        make_rescheduled(
            "and back",
            "2024-01-23T09:00",
            "2024-01-24",
            updated=rows.hours_after_watermark(1),
        ),
    ]
    assert collect_sorted_tuples(
        upcoming_events(spark, make_tables(feed_entries=entries))
    ) == [("ann", "series", at("2024-02-05"), None, at("2024-01-30T09:00"), 1)]


def test_recurrence_accepts_folded_lines_mixed_case_and_unrelated_properties(
    spark, make_tables
):
    recurrence = (
        "SUMMARY:Stand-up\r\n EXDATE: none\r\nDTSTART;VALUE=DATE-TIME:20240101T090000Z\r\n"
        "dtend:20240101T100000Z\r\nRRULE:freq=dai\r\n\tly;count=2"
    )
    data_dir = make_tables(
        feed_entries=[rows.entry("series", "event", event={"recurrence": recurrence})]
    )
    assert collect_sorted_tuples(event_occurrences(spark, data_dir), "start_time") == [
        (at("2024-01-01T09:00"),),
        (at("2024-01-02T09:00"),),
    ]
