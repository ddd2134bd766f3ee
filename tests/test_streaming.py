"""Tests for streaming jobs across failures, restarts and different micro-batch boundaries."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rosterflow.plans.defaults import WATERMARK, SCOPE
from rosterflow.plans.sync.config import SyncConfig
from rosterflow.sources.schemas import TABLES
from rosterflow.storage.state import JobState
from rosterflow.streaming import feeds, lifecycle, monitors, sync
from tests.support.people import (
    logged,
    mapping,
    members,
    person,
    queued,
    stop_before_commit,
)
from tests.support.tables import append_table_file, collect_sorted_tuples

BACKFILLS = [
    sync.sync_stream,
    sync.sync_group_stream,
    lifecycle.contact_lifecycle_stream,
    feeds.feed_upsert_stream,
    monitors.change_rate_stream,
    monitors.delivery_health_stream,
]


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends an input file, runs a streaming job on all available data and returns its state."""

    def append_and_run(job, table_name, rows):
        append_table_file(tmp_path / "arrivals", table_name, rows)
        stream_df = spark.readStream.schema(TABLES[table_name]).parquet(
            str(tmp_path / "arrivals")
        )
        job(stream_df, state_dir=str(tmp_path / "state")).trigger(
            availableNow=True
        ).start().awaitTermination()
        return JobState(spark, tmp_path / "state")

    return append_and_run


def delete_last_offset_commit(state_dir):
    """Simulate a crash right after the job commits its own state, so that Spark replays the last micro-batch."""
    last_commit = max(
        (state_dir / "_stream" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", BACKFILLS)
def test_backfill_resumed_after_failure_matches_single_batch_run(
    spark, sample_root, tmp_path, job
):
    data_dir = str(sample_root / "sf0.001")
    fail_second_batch = stop_before_commit(
        lambda values: 1 in (values.get("last_batch"), values.get("sent_batch"))
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_second_batch:
        job(spark, data_dir, str(tmp_path), batches=2)

    assert collect_sorted_tuples(
        job(spark, data_dir, str(tmp_path), batches=2)
    ) == collect_sorted_tuples(job(spark, data_dir, batches=1))


def test_stream_creates_once_syncs_late_rows_and_ignores_replayed_batch(
    feed, make_tables, tmp_path
):
    phone = {
        "phone_id": 1,
        "contact_id": 1,
        "phone": "555-1",
        "type_id": 2,
        "is_primary": True,
    }
    location = make_tables(contacts=map(person, (1, 2)), phones=[phone])
    job = partial(
        sync.follow_change_log,
        location=location,
        config=SyncConfig(SCOPE),
        since=WATERMARK,
    )

    feed(job, "change_log", [logged(1, 9)])
    delete_last_offset_commit(tmp_path / "state")
    state = feed(job, "change_log", [logged(1, 10, log_id=3), logged(2, 1)])

    assert collect_sorted_tuples(
        state.history("runs"), "run_no", "created", "updated"
    ) == [(1, 1, 0), (2, 1, 1)]
    assert collect_sorted_tuples(
        state.read("directory"), "name.family", "phone.label"
    ) == [("L1", "mobile"), ("L2", None)]
    assert collect_sorted_tuples(
        state.read("id_map"), "remote_id"
    ) == collect_sorted_tuples(state.read("directory"), "remote_id")


def test_batch_without_contact_changes_skips_sync_run(feed, make_tables):
    job = partial(
        sync.follow_change_log,
        location=make_tables(),
        config=SyncConfig(SCOPE),
        since=WATERMARK,
    )
    state = feed(job, "change_log", [logged(1, entity_table="note"), logged(2, -1)])
    assert state.version == 1 and state.history("outcomes").count() == 0


def test_group_stream_detects_unlogged_membership_changes(feed, make_tables):
    for member in (1, 2):
        location = make_tables(
            contacts=map(person, (1, 2)), group_members=members(member)
        )
        job = partial(
            sync.follow_change_log,
            location=location,
            config=SyncConfig(SCOPE, [1]),
            since=WATERMARK,
        )
        state = feed(job, "change_log", [logged(99, log_id=member)])
        assert collect_sorted_tuples(state.read("directory"), "name.family") == [
            (f"L{member}",)
        ]


def test_queue_rows_are_processed_exactly_once_in_order_across_restarts(
    feed, table, tmp_path
):
    job = partial(lifecycle.follow_queue, id_map=table("id_map", [mapping(1)]))
    feed(job, "sync_queue", [queued(2, 1, is_deleted=True), queued(1, 1)])
    delete_last_offset_commit(tmp_path / "state")
    state = feed(
        job,
        "sync_queue",
        [queued(4, 1), queued(3, 1), queued(3, 1), queued(2, 1, is_deleted=True)],
    )

    assert collect_sorted_tuples(state.history("actions"), "queue_id", "action") == [
        (1, "update"),
        (2, "delete"),
        (3, "create"),
        (4, "update"),
    ]
    assert collect_sorted_tuples(state.read("contacts")) == [
        (1, 1, 2, 1, 0, 4, "update", True)
    ]


def test_late_and_duplicate_log_rows_are_counted_once_by_event_hour(feed):
    feed(monitors.monitor_change_rate, "change_log", [logged(1, 0), logged(2, 500)])
    state = feed(
        monitors.monitor_change_rate,
        "change_log",
        [logged(1, 0), logged(1, 0.5, log_id=3)],
    )

    assert collect_sorted_tuples(
        state.read("hours"), "hour_start", "changes", "entities"
    ) == [(WATERMARK, 2, 1), (WATERMARK + timedelta(hours=500), 1, 1)]


def test_late_older_version_does_not_overwrite_newer_version(feed):
    def make_page_response(response_id, day):
        entry = f"<entry><id>e</id><title>day {day}</title><updated>2024-01-0{day}T00:00:00Z</updated></entry>"
        return {
            "response_id": response_id,
            "method": "GET",
            "status": 200,
            "body": f'<feed xmlns="urn:example:atom">{entry}</feed>',
        }

    feed(feeds.follow_pages, "http_responses", [make_page_response(1, 5)])
    state = feed(
        feeds.follow_pages,
        "http_responses",
        [make_page_response(1, 5), make_page_response(2, 4)],
    )

    assert collect_sorted_tuples(
        state.read("entries"), "title", "response_id", "copies"
    ) == [("day 5", 1, 2)]


def test_late_responses_are_counted_once_without_executor_state_store(feed, tmp_path):
    def make_timeout_response(response_id, days):
        return {
            "response_id": response_id,
            "received_at": WATERMARK + timedelta(days),
            "queue_id": 1,
        }

    job = monitors.monitor_delivery_health
    feed(
        job,
        "http_responses",
        [make_timeout_response(1, 0), make_timeout_response(2, 9)],
    )
    delete_last_offset_commit(tmp_path / "state")
    state = feed(
        job,
        "http_responses",
        [make_timeout_response(2, 9), make_timeout_response(3, 0)],
    )

    windows = collect_sorted_tuples(
        state.read("windows"), "window_start", "responses", "outage"
    )
    assert [window[1:] for window in windows] == [(2, True)] * 3 + [(1, True)] * 3
    assert not (tmp_path / "state" / "_stream" / "state").exists()
