"""Outages, dead letters and full repairs. Connectors and their answers are made up for the tests."""

from contextlib import nullcontext
from functools import partial

import pytest

from rosterflow.functions.namespaces import Namespaces
from rosterflow.operators.sync.delivery import Endpoint
from rosterflow.operators.sync.payloads import PROFILE_URL
from rosterflow.operators.sync.reports import delivery_report
from rosterflow.plans.defaults import DIRECTORY_URL, NOW, REQUESTER, SCOPE
from rosterflow.plans.sync import recovery, scheduled, sending
from rosterflow.plans.sync.config import RemoteDirectory, SyncConfig
from rosterflow.plans.sync.run import (
    DirectoryUnavailable,
    drain_queue,
    open_sync_state,
    requeue,
    sync_once,
)
from rosterflow.sources.connectors import Response
from rosterflow.sources.tables import scan_sources, table_path
from rosterflow.storage.state import JobState
from rosterflow.streaming.feeds import feed_upsert_stream
from tests.support.people import logged, mapping, person, queued
from tests.support.rows import hours_after_watermark, make_response
from tests.support.tables import collect_dicts, collect_sorted_tuples

ENDPOINT = Endpoint(DIRECTORY_URL, SCOPE, REQUESTER)


def make_fixed_status_settings(status):
    """Return a SyncConfig whose stub directory responds to every request with the given status."""

    def send(request):
        return Response(
            status,
            f'<entry xmlns="urn:example:atom"><id>base/n{request.contact_id}</id></entry>',
        )

    return SyncConfig(
        SCOPE,
        max_processed=None,
        target=RemoteDirectory(ENDPOINT, partial(nullcontext, send)),
    )


@pytest.fixture
def backlog(spark, make_tables):
    data_dir = make_tables(
        sync_queue=[
            queued(1, 1),
            queued(2, 2),
            queued(3, 2),
            queued(4, 3, is_deleted=True),
        ]
    )
    return open_sync_state(spark, adopt={"queue": table_path(data_dir, "sync_queue")})


def test_drain_delivers_all_contacts_after_repeated_outages(backlog):
    for status in (503, None, 500, 503):
        with pytest.raises(DirectoryUnavailable, match="3 rows wait"):
            drain_queue(backlog, make_fixed_status_settings(status), NOW)
    assert collect_sorted_tuples(
        backlog.read("queue"), "queue_id", "attempts", "refusals"
    ) == [(1, 4, 0), (2, 4, 0), (3, 4, 0)]
    drain_queue(backlog, make_fixed_status_settings(201), NOW)

    assert collect_sorted_tuples(backlog.read("id_map"), "contact_id", "remote_id") == [
        (1, "n1"),
        (2, "n2"),
    ]
    assert [
        result
        for _, result in collect_sorted_tuples(
            backlog.history("runs"), "run_no", "result"
        )
    ] == ["failed"] * 4 + ["ok"]
    assert collect_sorted_tuples(delivery_report(backlog.history("outcomes"))) == [
        (1, "create", "done", 5, 1, 1, 0),
        (2, "create", "done", 5, 2, 1, 0),
        (3, "noop", "done", 1, 1, 0, 0),
    ]


def test_rejected_rows_can_be_requeued(backlog):
    drain_queue(backlog, make_fixed_status_settings(400), NOW)
    assert collect_sorted_tuples(
        backlog.read("dead_letters"), "queue_id", "refusals", "last_status"
    ) == [(queue_id, 3, 400) for queue_id in (1, 2, 3)]

    assert collect_sorted_tuples(
        requeue(backlog, max_refusals=4), "queue_id", "state"
    ) == [(1, "requeued"), (2, "superseded"), (3, "requeued")]
    drain_queue(backlog, make_fixed_status_settings(201), NOW)
    assert (
        collect_sorted_tuples(backlog.read("id_map"), "contact_id") == [(1,), (2,)]
        and backlog.read("dead_letters").count() == 0
    )


def test_new_snapshot_does_not_inherit_refusal_count(spark, make_tables, backlog):
    unchanged_dir, changed_dir = (
        make_tables(contacts=[person(1)], change_log=log) for log in ([], [logged(1)])
    )
    for run, data_dir in enumerate([unchanged_dir, unchanged_dir, changed_dir]):
        sync_once(
            scan_sources(spark, data_dir),
            backlog,
            make_fixed_status_settings(400),
            hours_after_watermark(run),
        )

    assert collect_sorted_tuples(backlog.read("queue"), "contact_id", "refusals") == [
        (1, 1),
        (1, 3),
    ]
    assert collect_sorted_tuples(backlog.read("dead_letters"), "contact_id") == [
        (2,),
        (2,),
    ]


def test_dead_letters_are_requeued_once_after_pending_rows(
    spark, make_tables, tmp_path
):
    rows = [
        queued(1, 1, last_name="Kept"),
        queued(2, 2),
        queued(3, 3),
        queued(4, 3, is_deleted=True),
        queued(5, 5),
    ]
    statuses = {
        1: [None, 302, 400, 400],
        2: [400, 404, 499],
        3: [503] * 3,
        5: [400, 503],
        99: [400],
    }
    responses = [
        make_response(10 * queue_id + attempt, queue_id, status)
        for queue_id in statuses
        for attempt, status in enumerate(statuses[queue_id])
    ]
    data_dir = make_tables(sync_queue=rows, http_responses=responses * 2)

    assert collect_sorted_tuples(
        recovery.requeue_dead_letters(spark, data_dir, str(tmp_path))
    ) == [
        (1, 1, "requeued", 4, 2, 2),
        (2, 2, "held", 3, 3, None),
        (3, 3, "superseded", 3, 0, None),
        (5, 5, "waiting", 2, 1, 1),
    ]
    recovery.requeue_dead_letters(spark, data_dir, str(tmp_path))
    state = JobState(spark, tmp_path)
    pending_rows = collect_sorted_tuples(
        state.read("queue"), "queue_id", "contact_id", "last_name", "attempts"
    )
    assert (
        pending_rows == [(5, 5, None, 2), (7, 1, "Kept", 0)]
        and state.values["queue_depth"] == 2
    )
    assert collect_sorted_tuples(
        state.read("dead_letters"), "queue_id", "last_status"
    ) == [(2, 499)]


def test_late_arriving_responses_are_applied_in_order(spark, make_tables, tmp_path):
    def make_created_response(response_id, queue_id):
        body = f'<entry xmlns="urn:example:atom"><id>base/n{response_id}</id></entry>'
        return make_response(response_id, queue_id, 201, "POST", body=body)

    queue = [queued(1, 7), queued(2, 8), queued(3, 9)]
    initial_responses = [
        make_created_response(5, 1),
        make_response(6, 2, 200, "DELETE"),
    ]
    for responses in (
        initial_responses,
        [
            *initial_responses,
            make_created_response(1, 1),
            make_created_response(2, 2),
            make_created_response(3, 3),
        ],
    ):
        id_map = recovery.sync_resume_id_map(
            spark,
            make_tables(sync_queue=queue, http_responses=responses),
            str(tmp_path),
        )
    assert collect_sorted_tuples(id_map) == [
        (7, "n1", hours_after_watermark(1)),
        (9, "n3", hours_after_watermark(3)),
    ]


def test_standard_atom_namespace_is_preserved_across_render_delivery_and_resume(
    spark, make_tables, tmp_path
):
    atom = "http://www.w3.org/2005/Atom"
    queue = [queued(1, 7), queued(2, 7)]
    job_kwargs = {"namespaces": Namespaces(atom=atom)}
    data_dir = make_tables(sync_queue=queue[:1])
    [(document,)] = collect_sorted_tuples(
        sending.render_contact_xml(spark, data_dir, **job_kwargs), "xml"
    )
    sending.deliver_requests(spark, data_dir, str(tmp_path), **job_kwargs)
    assert f'xmlns="{atom}"' in document and collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/requests/*"), "body"
    ) == [(document,)]

    response_body = document.replace("</entry>", "<id>base/new</id></entry>")
    page = make_response(
        2, None, 200, "GET", body=f'<feed xmlns="{atom}">{response_body}</feed>'
    )
    responses_dir = make_tables(
        sync_queue=queue,
        http_responses=[make_response(1, 1, 201, "POST", body=response_body), page],
    )
    assert collect_sorted_tuples(
        recovery.sync_resume_id_map(spark, responses_dir, **job_kwargs)
    ) == [(7, "new", hours_after_watermark(1))]
    assert collect_sorted_tuples(
        recovery.sync_resume_queue(spark, responses_dir, **job_kwargs)
    ) == [(2, 7, "new", False, "filled")]
    assert collect_sorted_tuples(
        feed_upsert_stream(spark, responses_dir, batches=1, **job_kwargs), "entry_id"
    ) == [("base/new",)]


def make_complete_entry(contact_id, remote_id, **overrides):
    phone = {"text": "555", "label": "mobile", "is_primary": True}
    fields = {
        "name": {"given": None, "family": f"L{contact_id}"},
        "organization": None,
        "email": None,
        "phone": phone,
    }
    return {
        "remote_id": remote_id,
        "profile_url": f"{PROFILE_URL}{contact_id}",
        **fields,
        **overrides,
    }


@pytest.fixture
def drifted(make_tables):
    return make_tables(
        contacts=map(person, range(1, 7)),
        phones=[
            {
                "phone_id": i,
                "contact_id": i,
                "phone": "555",
                "type_id": 2,
                "is_primary": True,
            }
            for i in range(1, 7)
        ],
        id_map=map(mapping, (1, 2, 3, 4, 6, 8)),
        directory_entries=[
            make_complete_entry(1, "r1"),
            make_complete_entry(
                2, "r2", phone={"text": "555", "label": "home_fax", "is_primary": True}
            ),
            make_complete_entry(3, "r3", phone={"text": "555", "label": "mobile"}),
            make_complete_entry(4, "r4", profile_url="https://elsewhere.example.org/"),
            make_complete_entry(5, "unbooked"),
            make_complete_entry(6, "r6"),
            make_complete_entry(8, "r8"),
            make_complete_entry(9, "by hand", profile_url=None),
        ],
        sync_queue=[
            queued(1, 5, last_name="Outdated"),
            queued(2, 6, remote_id="r6", last_name="Outdated"),
            queued(3, 7),
        ],
    )


def assert_repaired(state):
    remote_ids = {contact_id: f"r{contact_id}" for contact_id in range(1, 7)} | {
        5: "unbooked"
    }
    expected = [
        make_complete_entry(9, "by hand", profile_url=None),
        *(make_complete_entry(*pair) for pair in remote_ids.items()),
    ]
    assert {
        row["remote_id"]: row for row in collect_dicts(state.read("directory"))
    } == {row["remote_id"]: row for row in expected}
    assert (
        dict(collect_sorted_tuples(state.read("id_map"), "contact_id", "remote_id"))
        == remote_ids
    )
    assert state.read("queue").count() == state.read("dead_letters").count() == 0


def test_reconcile_fixes_labels_flags_and_links_and_adopts_unmapped_entries(
    spark, drifted, tmp_path
):
    assert collect_sorted_tuples(
        scheduled.sync_full_reconcile(spark, drifted, str(tmp_path))
    ) == [
        *(
            (contact_id, "stale", "update", f"r{contact_id}")
            for contact_id in (2, 3, 4)
        ),
        (5, "adopted", "update", "unbooked"),
        (6, "queued", "update", "r6"),
        (7, "leaver", "noop", None),
        (8, "leaver", "delete", "r8"),
    ]
    assert_repaired(JobState(spark, tmp_path))


def test_reconcile_converges_when_older_rows_are_sent_first(spark, drifted):
    tables = {
        "queue": "sync_queue",
        "id_map": "id_map",
        "directory": "directory_entries",
    }
    state = open_sync_state(
        spark,
        adopt={name: table_path(drifted, table) for name, table in tables.items()},
    )
    sync_once(
        scan_sources(spark, drifted),
        state,
        SyncConfig(SCOPE, max_processed=3),
        NOW,
        repair=True,
    )
    drain_queue(state, SyncConfig(SCOPE), NOW)
    assert_repaired(state)
