"""Tests for payloads, routing and connectors. No test opens a socket; hosts and tokens are fake."""

import io
import re
from contextlib import contextmanager
from datetime import timedelta
from http.client import HTTPSConnection
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from rosterflow.functions.contacts import email_label, phone_label
from rosterflow.operators.sync.delivery import Endpoint, deliver, build_requests
from rosterflow.operators.sync.queue import classify_actions
from rosterflow.plans.defaults import NOW
from rosterflow.plans.sync import sending
from rosterflow.plans.sync.run import DirectoryUnavailable
from rosterflow.sources.connectors import (
    Response,
    HttpsConnector,
    RecordingConnector,
    Request,
)
from rosterflow.sources.schemas import DIRECTORY_ENTRIES
from rosterflow.storage.state import JobState
from tests.support import dom
from tests.support.dom import ATOM, CONTACT, DATA, first_child
from tests.support.people import Stopped, queued, stop_before_commit
from tests.support.tables import collect_dicts, read_rows, collect_sorted_tuples

HOST = "directory.example.net"
ENDPOINT = Endpoint(f"https://{HOST}/feeds", "example.org", "admin@example.org")


def none_if_empty_or_zero(text):
    return None if text in ("", "0") else text


def test_rendered_xml_round_trips_queued_values(spark, data_dir):
    queue_by_id = {
        row["queue_id"]: row
        for row in read_rows(data_dir, "sync_queue")
        if not row["is_deleted"]
    }
    rendered_rows = collect_dicts(sending.render_contact_xml(spark, data_dir))
    assert sorted(row["queue_id"] for row in rendered_rows) == sorted(queue_by_id)

    for rendered in rendered_rows:
        row = {
            name: none_if_empty_or_zero(value)
            for name, value in queue_by_id[rendered["queue_id"]].items()
        }
        row["phone"] = row["phone"] and " x".join(
            filter(None, (row["phone"], row["phone_ext"]))
        )
        fields = (
            "first_name",
            "last_name",
            "job_title",
            "organization",
            "email",
            "phone",
        )
        expected = [
            row[name] and re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", "", row[name])
            for name in fields
        ]

        entry = dom.parse_root(rendered["xml"], ATOM, "entry")
        name, org, email, phone = (
            first_child(entry, DATA, tag)
            for tag in ("name", "organization", "email", "phoneNumber")
        )
        leaves = [
            first_child(name, DATA, "givenName"),
            first_child(name, DATA, "familyName"),
        ]
        leaves += [
            first_child(org, DATA, "orgTitle"),
            first_child(org, DATA, "orgName"),
        ]
        actual = [
            *(leaf and dom.all_text(leaf) for leaf in leaves),
            dom.attribute(email, "address"),
            phone and dom.all_text(phone),
        ]

        assert actual == expected
        assert [
            rendered[column] for column in ("org_name", "address", "phone_text")
        ] == expected[3:]
        assert (bool(name), bool(org)) == (any(leaves[:2]), any(leaves[2:]))
        assert rendered["children"] == ",".join(
            child.localName for child in dom.children(entry)
        )
        assert (
            rendered["has_etag"]
            == (dom.etag(entry) == "*")
            == (row["remote_id"] is not None)
        )
        assert dom.href(entry, "profile", (CONTACT, "website")).endswith(
            f"&cid={row['contact_id']}"
        )


def test_rendered_xml_includes_labels_and_primary_flags(spark, make_tables):
    email = {
        "email": "a&b@example.org",
        "email_location_id": 3,
        "email_is_primary": True,
    }
    phone = {
        "phone": "555-1",
        "phone_type_id": 3,
        "phone_location_id": 5,
        "phone_is_primary": False,
    }
    data_dir = make_tables(
        sync_queue=[queued(1, 2, organization="R&D", **email, **phone)]
    )
    category, _, *labelled_elements = dom.children(
        dom.parse_root(sending.render_contact_xml(spark, data_dir).first().xml)
    )

    assert (category.getAttribute("scheme"), category.getAttribute("term")) == (
        f"{DATA}#kind",
        f"{CONTACT}#contact",
    )
    assert [
        (dom.attribute(element, "rel"), dom.attribute(element, "primary"))
        for element in labelled_elements
    ] == [
        (f"{DATA}#work", None),
        (f"{DATA}#other", "true"),
        (f"{DATA}#work_fax", None),
    ]


@pytest.mark.parametrize(
    ("location", "email", "landline", "fax"),
    [
        (1, "home", "home", "home_fax"),
        (2, "work", "work", "work_fax"),
        (3, "other", "work", "work_fax"),
        (4, "other", "other", "fax"),
        (5, "other", "work", "work_fax"),
        (None, "other", "other", "fax"),
    ],
)
def test_email_and_phone_labels(spark, location, email, landline, fax):
    phone_labels = [
        phone_label(lit(phone_type), lit(location))
        for phone_type in (1, 2, 3, 4, 9, None)
    ]
    labels = spark.range(1).select(email_label(lit(location)), *phone_labels).first()
    assert tuple(labels) == (email, landline, "mobile", fax, "pager", "other", "other")


def test_endpoint_routing(spark):
    personal_endpoint = Endpoint(
        f"https://{HOST}/feeds/", "ana@example.org", "a b@example.org"
    )
    [url] = spark.range(1).select(personal_endpoint.url("group", "get")).first()
    assert (
        url
        == f"https://{HOST}/feeds/groups/default/full?xoauth_requestor_id=a+b%40example.org"
    )

    with pytest.raises(ValueError, match="scope"):
        Endpoint(ENDPOINT.base_url, "", ENDPOINT.requester)
    with pytest.raises(ValueError, match="unknown object"):
        ENDPOINT.url("calendar", "get")
    with pytest.raises(ValueError, match="unknown operation"):
        ENDPOINT.url("contact", "merge")


def test_every_queue_row_gets_an_outcome(spark, make_tables, tmp_path):
    rows = [
        queued(1, 1),
        queued(2, 1, is_deleted=True),
        queued(3, 1, remote_id="r", is_deleted=True),
    ]
    output_dir = tmp_path / "with space"
    assert (
        sending.deliver_requests(
            spark, make_tables(sync_queue=rows), str(output_dir)
        ).count()
        == 2
    )

    outcomes_df = JobState(spark, output_dir).read("outcomes")
    assert collect_sorted_tuples(outcomes_df, "queue_id", "method", "ok") == [
        (1, "POST", True),
        (2, None, True),
        (3, "DELETE", True),
    ]


def test_deliver_does_not_connect_without_requests(table):
    def connect():
        raise AssertionError("connected")

    noops_df = classify_actions(table("sync_queue", [queued(1, 1, is_deleted=True)]))
    assert deliver(build_requests(noops_df, ENDPOINT), connect).count() == 0


def test_hot_contact_is_delivered_in_order_across_waves_with_stable_idempotency_keys(
    spark, table, tiny_slices, tmp_path
):
    queue_df = table(
        "sync_queue", [queued(i * 37 % 101, 1 if i % 4 else i) for i in range(100)]
    )
    requests_df = build_requests(classify_actions(queue_df), ENDPOINT)
    recorder = RecordingConnector(spark, str(tmp_path))
    responses_df = deliver(requests_df, recorder)
    deliver(requests_df, recorder)

    timestamps = [
        ts
        for _, ts in collect_sorted_tuples(
            responses_df.filter("contact_id = 1"), "queue_id", "received_at"
        )
    ]
    assert len(timestamps) == 75 and timestamps == sorted(timestamps)
    receipts_df = recorder.receipts(spark)
    assert receipts_df.agg(F.max("wave")).first()[0] > 1
    assert (
        collect_sorted_tuples(receipts_df.groupBy("request_key").count(), "count")
        == [(2,)] * 100
    )


def test_failed_task_leaves_no_partial_recording_and_connection_limit_is_respected(
    spark, table, tmp_path
):
    recorder = RecordingConnector(spark, str(tmp_path))
    with pytest.raises(Stopped), recorder() as send:
        send(Request("key", 0, 0, 0, "POST", "url", None))
        raise Stopped
    queue_df = table("sync_queue", [queued(i, i) for i in range(1, 30)])
    deliver(
        build_requests(classify_actions(queue_df), ENDPOINT), recorder, connections=2
    )

    assert collect_sorted_tuples(
        recorder.receipts(spark).agg(count("*"), count_distinct("connection"))
    ) == [(29, 2)]


def test_live_delivery_retries_then_dead_letters_and_sends_no_duplicates_after_crash(
    spark, make_tables, tmp_path
):
    call_log_path = str(tmp_path / "calls.txt")

    @contextmanager
    def connect():
        def send(request):
            with open(call_log_path, "a+") as log:
                log.seek(0)
                is_retry = str(request.contact_id) in log.read().split()
                log.write(f"{request.contact_id}\n")
            if request.contact_id == 3 or (request.contact_id == 2 and not is_retry):
                return (
                    Response(400, "refused")
                    if request.contact_id == 3
                    else Response(None, "timed out")
                )
            return Response(
                201,
                f'<entry xmlns="urn:example:atom"><id>base/id{request.contact_id}</id></entry>',
            )

        yield send

    rows = [
        queued(1, 1),
        queued(2, 1, last_name="Later"),
        queued(3, 2),
        queued(4, 3),
        queued(5, 4, is_deleted=True),
    ]
    args = (
        spark,
        make_tables(sync_queue=rows),
        str(tmp_path / "state"),
        ENDPOINT,
        connect,
    )
    with pytest.raises(Stopped), stop_before_commit(
        lambda values: values.get("run_no") == 1
    ):
        sending.deliver_to_live_directory(*args, NOW)
    with pytest.raises(DirectoryUnavailable):
        sending.deliver_to_live_directory(*args, NOW + timedelta(hours=1))
    responses_df = sending.deliver_to_live_directory(*args, NOW + timedelta(hours=2))

    state = JobState(spark, tmp_path / "state")
    assert sorted(Path(call_log_path).read_text().split()) == [
        "1",
        "2",
        "2",
        "3",
        "3",
        "3",
    ]
    assert collect_sorted_tuples(responses_df, "queue_id", "status") == [
        (2, 201),
        (3, None),
        (3, 201),
        (4, 400),
        (4, 400),
        (4, 400),
    ]
    assert collect_sorted_tuples(state.read("id_map"), "contact_id", "remote_id") == [
        (1, "id1"),
        (2, "id2"),
    ]
    assert collect_sorted_tuples(
        state.read("directory"), "remote_id", "name.family"
    ) == [("id1", "Later"), ("id2", None)]
    assert collect_sorted_tuples(state.read("dead_letters"), "contact_id") == [(3,)]


class FakeHTTPSConnection:
    """Test double for an HTTPS connection. Each step is an exception to raise or a (status[, location]) tuple."""

    def __init__(self, *steps):
        self.steps = list(steps)
        self.calls = []
        self.closed = 0

    def request(self, *args):
        self.calls.append(args)

    def getresponse(self):
        step = self.steps.pop(0)
        if isinstance(step, Exception):
            raise step
        response = io.BytesIO(b"answer")
        response.status, response.getheader = (
            step[0],
            dict(zip(["Location"], step[1:], strict=False)).get,
        )
        return response

    def close(self):
        self.closed += 1

    def connector(self, **kwargs):
        def open_connection(host, timeout):
            assert (host, timeout) == (HOST, 10)
            return self

        return HttpsConnector(
            HOST,
            lambda _, url: {"Authorization": f"for {url}"},
            open_connection=open_connection,
            **kwargs,
        )


UPDATE_REQUEST = Request(
    "key", 1, 1, 0, "PUT", f"https://{HOST}/full/r1?a=1", "<entry>é</entry>"
)


def test_redirect_resends_request_signed_for_new_url():
    connection = FakeHTTPSConnection((302, "/moved?session=2"), (200,))
    with connection.connector()() as send:
        assert send(UPDATE_REQUEST) == Response(200, "answer")

    assert [call[:3] for call in connection.calls] == [
        ("PUT", path, UPDATE_REQUEST.body.encode())
        for path in ("/full/r1?a=1", "/moved?session=2")
    ]
    assert connection.calls[1][3] == {
        "Content-Type": "application/atom+xml",
        "Idempotency-Key": "key",
        "If-Match": "*",
        "Authorization": f"for https://{HOST}/moved?session=2",
    }
    assert connection.closed == 1


@pytest.mark.parametrize(
    "location", ["https://elsewhere.example.com/", f"http://{HOST}/", "https://[broken"]
)
def test_credentials_are_not_sent_on_cross_origin_redirect(location):
    connection = FakeHTTPSConnection((307, location))
    with connection.connector()() as send:
        assert send(UPDATE_REQUEST).status is None
    assert len(connection.calls) == 1


def test_too_many_redirects_and_timeouts_return_failed_responses():
    connection = FakeHTTPSConnection(
        (302, "/a"), (302, "/b"), TimeoutError("slow"), (200,)
    )
    with connection.connector(max_redirects=1)() as send:
        assert [send(UPDATE_REQUEST).status for _ in range(3)] == [302, None, 200]


def test_https_connector_is_serialized_to_executors(table):
    class UnreachableConnection(HTTPSConnection):
        def connect(self):
            raise TimeoutError("no route")

    connector = HttpsConnector(
        HOST, lambda method, url: {}, open_connection=UnreachableConnection
    )
    requests_df = build_requests(
        classify_actions(table("sync_queue", [queued(1, 1), queued(2, 1)])), ENDPOINT
    )
    assert (
        collect_sorted_tuples(deliver(requests_df, connector), "status", "body")
        == [(None, "TimeoutError('no route')")] * 2
    )


def test_merge_quarantines_unknown_ids_and_assigns_deterministic_ids(
    spark, make_tables, tmp_path
):
    rows = [
        queued(1, 1, email="a@example.org", email_location_id=2),
        queued(2, 2, remote_id="gone"),
    ]
    data_dir = make_tables(
        sync_queue=[*rows, queued(3, 3, remote_id="lost", is_deleted=True)],
        directory_entries=[{"remote_id": "r"}],
    )
    results = []
    for _ in range(2):
        sending.directory_merge(spark, data_dir, str(tmp_path))
        results.append(
            collect_sorted_tuples(
                JobState(spark, tmp_path).read("directory"), "email.label", "remote_id"
            )
        )

    state = JobState(spark, tmp_path)
    assert results[0] == results[1] and [label for label, _ in results[0]] == [
        None,
        "work",
    ]
    assert state.read("directory").schema == DIRECTORY_ENTRIES
    assert collect_sorted_tuples(state.read("unknown_ids"), "remote_id", "action") == [
        ("gone", "update"),
        ("lost", "delete"),
    ]
