"""Edge case tests for the sync reports and audits, with hand-computed expected results."""

from datetime import timedelta

from rosterflow.operators.sync.payloads import PROFILE_URL
from rosterflow.plans.defaults import WATERMARK
from tests.support.people import logged, mapping, members, person, queued
from tests.support.rows import hours_after_watermark, make_response


def emails(*rows):
    return [
        dict(
            email_id=email_id, contact_id=contact_id, email=email, is_primary=is_primary
        )
        for email_id, (contact_id, email, is_primary) in enumerate(rows, 1)
    ]


def phones(*rows):
    return [
        dict(
            phone_id=phone_id, contact_id=contact_id, phone=phone, is_primary=is_primary
        )
        for phone_id, (contact_id, phone, is_primary) in enumerate(rows, 1)
    ]


def test_late_log_rows_include_ties_and_round_delays_down(report):
    late_timestamp = hours_after_watermark(4) + timedelta(microseconds=1)
    change_log = [
        logged(1, 5),
        *[logged(2, 5)] * 2,
        logged(3, 99, entity_table="Contact"),
        logged(4) | {"modified_at": late_timestamp},
        logged(5, 4),
        logged(6) | {"modified_at": None},
        logged(7, 6),
    ]
    assert report("late_log_rows", change_log=change_log[::-1]) == [
        (2, 2, hours_after_watermark(5), hours_after_watermark(5), 0, True),
        (4, 4, late_timestamp, hours_after_watermark(5), 3_599, True),
        (5, 5, hours_after_watermark(4), hours_after_watermark(5), 3_600, False),
    ]


def test_directory_orphans_are_classified_by_first_matching_rule(report):
    url_suffixes = {
        "r1": "1",
        "R1": "001",
        "b": "2",
        "c": "3",
        "d": "9",
        "e": "2\n",
        "f": "1" * 19,
    }
    actual = report(
        "directory_orphans",
        contacts=[person(1), person(2), person(3, is_deleted=True)],
        id_map=[mapping(1), mapping(2, "vanished")],
        directory_entries=[
            {"remote_id": remote_id, "profile_url": PROFILE_URL + suffix}
            for remote_id, suffix in url_suffixes.items()
        ],
    )
    assert actual == [
        ("R1", 1, "r1", "duplicate"),
        ("b", 2, None, "unbooked"),
        ("c", 3, None, "contact_gone"),
        ("d", 9, None, "contact_gone"),
        ("e", None, None, "foreign"),
        ("f", None, None, "foreign"),
    ]


def test_duplicate_clusters_are_transitive_and_exclude_placeholders_and_deleted_contacts(
    report,
):
    at_limit_ids = range(100, 120)
    placeholder_ids = range(200, 221)
    actual = report(
        "duplicate_contact_clusters",
        contacts=[
            *map(person, (1, 2, 3, 5, 6, *at_limit_ids, *placeholder_ids)),
            person(4, is_deleted=True),
        ],
        emails=emails(
            *[
                (1, " A@example.org", None),
                (2, "a@EXAMPLE.org ", False),
                (5, "none", True),
                (6, "none", True),
            ],
            *[
                (3, "b@example.org", True),
                (4, "b@example.org", True),
                (4, "c@example.org", True),
                (5, "c@example.org", True),
            ],
            *(
                (contact_id, "twenty@example.org", True)
                for contact_id in (*at_limit_ids, 100)
            ),
            *((contact_id, "info@example.org", True) for contact_id in placeholder_ids),
        ),
        phones=phones(
            (2, "555-0101", True),
            (3, "(555) 01 01", None),
            (5, "555-010", True),
            (6, "555-010", True),
        ),
    )
    assert actual == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((contact_id, 100, 20) for contact_id in at_limit_ids),
    ]


def test_group_impact_accounts_for_every_mapped_contact(report):
    actual = report(
        "group_sync_impact",
        contacts=[
            person(1),
            person(2),
            person(3, is_deleted=True),
            person(4, contact_type="Household", is_deleted=True),
        ],
        id_map=[mapping(1, "0"), mapping(2), mapping(3), mapping(4), mapping(8)],
        group_members=[*members(1, 1, 2, 3, 4, 9), {"group_id": 2, "contact_id": 8}],
    )
    assert actual == [(1, 5, 1, 1, 1, 2), (2, 1, 0, 0, 3, 1)]


def test_primary_conflicts_flag_multiple_or_missing_primaries(report):
    actual = report(
        "primary_conflicts",
        contacts=[person(1), person(2), person(3, is_deleted=True)],
        emails=emails(
            (1, "x", False),
            (1, "a", True),
            (1, "A", True),
            (1, None, True),
            (2, "b", True),
            (3, "c", None),
        ),
        phones=phones((2, "1", None), (None, "2", False), (9, "3", False)),
    )
    assert actual == [(1, "email", 4, 3, 2, 2), (2, "phone", 1, 0, 0, None)]


def test_width_violations_count_code_points_of_outgoing_values(report):
    actual = report(
        "queue_width_violations",
        contacts=[
            person(1, first_name="😀" * 64, last_name="😀" * 64 + " ", is_deleted=True),
            person(2),
        ],
        id_map=[mapping(2, "r" * 33)],
        emails=emails((2, "short", True), (2, "e" * 99, True)),
    )
    assert actual == [
        (1, "last_name", 64, 65, "😀" * 64),
        (2, "remote_id", 32, 33, "r" * 32),
    ]


def test_non_deleted_row_after_delete_is_classified_as_create(report):
    rows = [
        queued(queue_id, 1, is_deleted=queue_id in (2, 3)) for queue_id in range(1, 6)
    ] + [queued(6, 2, remote_id="ignored")]
    assert report(
        "contact_lifecycle", sync_queue=rows, id_map=[mapping(1), mapping(2, "0")]
    ) == [
        (1, 1, 1, "update", 0, True),
        (2, 1, 2, "delete", 0, False),
        (3, 1, 3, "noop", 0, False),
        (4, 1, 4, "create", 1, True),
        (5, 1, 5, "update", 1, True),
        (6, 2, 1, "create", 1, True),
    ]


def test_payloads_drop_placeholders_and_dependent_fields(report):
    placeholder_fields = dict(
        first_name="0",
        last_name="",
        email="0",
        email_is_primary=True,
        phone="",
        phone_ext="7",
    )
    email_fields = dict(
        email="a@example.org", email_location_id=3, email_is_primary=False
    )
    phone_fields = dict(
        phone="555",
        phone_ext="7",
        phone_type_id=3,
        phone_location_id=3,
        phone_is_primary=True,
    )
    rows = [
        queued(1, 5, **placeholder_fields),
        queued(2, 6, first_name=" ", job_title="Cook", **email_fields, **phone_fields),
        queued(3, 7, is_deleted=True),
    ]
    profile = (" ", None, None, "Cook", "work")
    contact_info = ("a@example.org", "other", None, "555 x7", "work_fax", True)
    assert report("directory_payloads", sync_queue=rows) == [
        (1, f"{PROFILE_URL}5", *[None] * 11),
        (2, f"{PROFILE_URL}6", *profile, *contact_info),
    ]


def test_run_summaries_deduplicate_responses_and_count_any_method_as_processed(report):
    responses = [
        *[make_response(1, 1, 201, "POST", run_no=1)] * 2,
        make_response(2, 2, 100, "post", run_no=1),
        make_response(3, 3, None, run_no=2),
        make_response(4, 3, 300, run_no=2),
        make_response(5, 3, 299, "DELETE", run_no=7),
        make_response(6, None, 200, "GET"),
    ]
    assert report("run_summaries", http_responses=responses) == [
        (
            1,
            1,
            0,
            0,
            2,
            0,
            2,
            "1 contact(s) created. 0 contact(s) updated. 0 contact(s) deleted.",
        ),
        (2, 0, 0, 0, 0, 2, 2, "Nothing needed to be synchronized."),
        (
            7,
            0,
            0,
            1,
            1,
            0,
            3,
            "0 contact(s) created. 0 contact(s) updated. 1 contact(s) deleted.",
        ),
    ]


def test_queue_with_three_batch_backlog_is_not_refilled(report):
    rows = [
        queued(i, i // 2, remote_id="r" if i < 10 else "0", is_deleted=i in (1, 11))
        for i in range(150)
    ]
    actual = report(
        "sync_bounded_run",
        sync_queue=rows,
        contacts=[person(500)],
        change_log=[logged(500), logged(9, 3)],
    )
    assert actual == [
        ("default", 50, False, WATERMARK, 19, 4, 1, 50, 100),
        ("half", 75, True, hours_after_watermark(3), 32, 4, 1, 75, 76),
    ]


def test_sync_status_counts_rows_successes_and_pending_contacts(report):
    actual = report(
        "sync_status",
        sync_queue=[queued(1, 1), queued(2, 2), queued(3, 2)],
        http_responses=[
            make_response(1, 1, 200),
            make_response(2, 1, 200),
            make_response(3, 77, 201),
            make_response(4, 2, 500, run_no=6),
        ],
        contacts=[
            person(1, is_deleted=True),
            person(2),
            person(3, contact_type="individual"),
        ],
        change_log=[logged(1), logged(1), logged(2, 0), logged(3)],
    )
    assert actual == [(3, 2, 2, 1, 6, hours_after_watermark(3), 1)]
    assert report("sync_status") == [(0, 0, 0, 0, None, None, 0)]
