"""Tests for the output of a single sync run and the state accumulated across runs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import length

from rosterflow.operators.sync import extract
from rosterflow.operators.sync.queue import classify_actions, can_refill
from rosterflow.plans.audits.contacts import directory_drift_audit, sync_blind_spots
from rosterflow.plans.defaults import WATERMARK, NOW, SCOPE
from rosterflow.plans.sync import scheduled
from rosterflow.plans.sync.config import RemoteDirectory, SyncConfig
from rosterflow.plans.sync.run import (
    TooManyDeletes,
    open_sync_state,
    get_watermark,
    sync_once,
)
from rosterflow.sources.schemas import DIRECTORY_ENTRIES
from rosterflow.sources.tables import scan_sources
from rosterflow.storage.state import JobState
from tests.support.people import (
    Stopped,
    logged,
    mapping,
    members,
    person,
    queued,
    stop_before_commit,
)
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)

HOUR = timedelta(hours=1)
COUNT_FIELDS = ("created", "updated", "deleted", "processed")


def contents(state):
    """Return the job state's values and sorted table rows for equality checks."""
    tables = [
        state.read(name) for name in ("queue", "id_map", "directory", "dead_letters")
    ] + [state.history("runs")]
    return state.values, [sorted(map(str, collect_dicts(df))) for df in tables]


@pytest.fixture
def every_case(make_tables):
    """Create one contact per relevant combination of type, deletion flag, ID mapping, membership and change log."""
    deleted = {"is_deleted": True}
    organization = {"contact_type": "Organization"}
    overrides = {3: deleted, 4: deleted, 7: deleted, 9: organization, 10: organization}
    mapped_ids = (2, 3, 6, 7, 8, 10, 11, 12)
    return make_tables(
        contacts=[person(i, **overrides.get(i, {})) for i in range(1, 14) if i != 11],
        id_map=map(mapping, mapped_ids),
        directory_entries=[
            {"remote_id": f"r{i}", "email": {"address": "old@example.org"}}
            for i in mapped_ids
        ],
        group_members=members(1, 2, 3, 4, 5, 6, 7, 9, 12),
        change_log=[
            *map(logged, (1, 2, 3, 4, 8, 11, 13)),
            logged(2, 2, log_id=20),
            logged(9, 5),
            logged(6, 0),
            logged(7, -1),
            logged(12, 9, entity_table="note"),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_extracts_changed_contacts_since_watermark(
    spark, every_case, monkeypatch, broadcast_limit, tmp_path
):
    monkeypatch.setattr(extract, "MAX_BROADCAST_IDS", broadcast_limit)
    snapshots_df = scheduled.extract_changed_contacts(spark, every_case, str(tmp_path))

    actions = dict(
        collect_sorted_tuples(classify_actions(snapshots_df), "contact_id", "action")
    )
    assert actions == {
        1: "create",
        2: "update",
        3: "delete",
        4: "noop",
        8: "update",
        13: "create",
    }
    assert (
        scheduled.extract_changed_contacts(spark, every_case, str(tmp_path)).count()
        == 0
    )
    state = JobState(spark, tmp_path)
    assert get_watermark(state) == WATERMARK + 5 * HOUR
    assert [
        contact_id
        for _, contact_id in collect_sorted_tuples(
            state.read("queue"), "queue_id", "contact_id"
        )
    ] == sorted(actions)


def test_extract_excludes_false_positives_from_saturated_bitmap(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(extract, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(extract, "BITMAP_WORDS", 1)
    contact_ids = range(-130, 130)
    emails = [
        {"email_id": i, "contact_id": i, "email": f"e{i}", "is_primary": True}
        for i in contact_ids
    ]
    data_dir = make_tables(
        contacts=map(person, contact_ids),
        emails=emails,
        change_log=map(logged, (-129, -1, 128)),
    )
    actual = collect_sorted_tuples(
        scheduled.extract_changed_contacts(spark, data_dir), "contact_id", "email"
    )
    assert actual == [(-129, "e-129"), (-1, "e-1"), (128, "e128")]


def test_extracts_group_changes_with_reason_and_action(spark, every_case):
    changes_df = classify_actions(
        scheduled.extract_group_changes(spark, every_case, group_ids=[1])
    )
    assert collect_sorted_tuples(
        changes_df, "contact_id", "reason", "action", "last_name"
    ) == [
        (1, "changed", "create", "L1"),
        (2, "changed", "update", "L2"),
        (3, "changed", "delete", "L3"),
        (4, "changed", "noop", "L4"),
        (5, "unmapped", "create", "L5"),
        (7, "still_mapped", "delete", "L7"),
        *((contact_id, "leaver", "delete", None) for contact_id in (8, 10, 11)),
    ]


def test_sync_writes_directory_id_map_and_run_counts(spark, every_case, tmp_path):
    scheduled.sync_all_contacts(spark, every_case, str(tmp_path))
    state = JobState(spark, tmp_path)

    id_map = {row["contact_id"]: row for row in collect_dicts(state.read("id_map"))}
    directory = {
        row["remote_id"]: row for row in collect_dicts(state.read("directory"))
    }
    assert {
        contact_id: row["synced_at"] for contact_id, row in id_map.items()
    } == dict.fromkeys((1, 2, 8, 13), NOW) | dict.fromkeys(
        (6, 7, 10, 11, 12), WATERMARK
    )
    assert directory.keys() == {row["remote_id"] for row in id_map.values()}
    assert directory[id_map[13]["remote_id"]]["profile_url"].endswith("cid=13")
    assert (directory["r2"]["name"], directory["r2"]["email"]) == (
        {"given": None, "family": "L2"},
        None,
    )
    assert directory["r6"]["email"]["address"] == "old@example.org"
    assert state.read("directory").schema == DIRECTORY_ENTRIES
    assert state.read("queue").count() == 0
    assert collect_sorted_tuples(state.history("runs"), *COUNT_FIELDS, "mark") == [
        (2, 2, 1, 6, WATERMARK + 5 * HOUR)
    ]


def test_sync_handles_shared_placeholder_and_existing_remote_ids(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(
        id_map=[
            mapping(1, "shared"),
            mapping(2, "shared"),
            mapping(3, "shared"),
            mapping(4, "0"),
            mapping(5),
        ],
        directory_entries=[{"remote_id": "shared"}],
        sync_queue=[
            queued(1, 3, remote_id="shared", is_deleted=True),
            queued(2, 1, remote_id="shared"),
            queued(3, 4),
            queued(4, 5),
        ],
    )
    scheduled.sync_all_contacts(spark, data_dir, str(tmp_path))

    state = JobState(spark, tmp_path)
    mappings = collect_sorted_tuples(
        state.read("id_map"), "contact_id", length("remote_id"), "synced_at"
    )
    assert mappings == [
        (1, len("shared"), NOW),
        (2, len("shared"), NOW),
        (4, 32, NOW),
        (5, len("r5"), WATERMARK),
    ]
    assert (
        state.read("directory")
        .filter("remote_id = 'shared' AND profile_url LIKE '%cid=1'")
        .count()
        == 1
    )


def test_failed_contacts_are_retried_until_dead_lettered(spark, make_tables, tmp_path):
    data_dir = make_tables(
        sync_queue=[
            queued(1, 1),
            queued(2, 2),
            queued(3, 2, remote_id="gone"),
            queued(4, 3),
        ]
    )
    for attempt in (1, 2):
        scheduled.sync_all_contacts(
            spark, data_dir, str(tmp_path), now=NOW + attempt * HOUR
        )
        assert collect_sorted_tuples(
            JobState(spark, tmp_path).read("queue"), "queue_id", "attempts"
        ) == [(2, attempt), (3, attempt)]
    scheduled.sync_all_contacts(spark, data_dir, str(tmp_path), now=NOW + 3 * HOUR)

    state = JobState(spark, tmp_path)
    assert state.read("queue").count() == 0
    assert collect_sorted_tuples(state.read("dead_letters"), "queue_id") == [(2,), (3,)]
    run_counts = collect_sorted_tuples(
        state.history("runs"), "run_no", "processed", "failed", "processed_total"
    )
    assert run_counts == [(1, 2, 1, 2), (2, 0, 1, 2), (3, 0, 1, 2)]


@pytest.mark.parametrize("job", [scheduled.sync_all_contacts, scheduled.sync_group])
def test_sync_is_idempotent_across_interruptions_and_replays(
    spark, every_case, tmp_path, job
):
    baseline_dir = str(tmp_path / "undisturbed")
    interrupted_dir = str(tmp_path / "disturbed")
    expected = collect_sorted_tuples(job(spark, every_case, baseline_dir))

    for stop_key in ("refilled", "finished_at"):
        with pytest.raises(Stopped), stop_before_commit(
            lambda values, key=stop_key: values.get(key)
        ):
            job(spark, every_case, interrupted_dir)
    for _ in range(2):
        assert (
            collect_sorted_tuples(job(spark, every_case, interrupted_dir)) == expected
        )
    assert contents(JobState(spark, interrupted_dir)) == contents(
        JobState(spark, baseline_dir)
    )


def test_initial_load_syncs_active_contacts_and_is_idempotent(
    spark, data_dir, make_tables, tmp_path
):
    sources = {
        name: read_rows(data_dir, name) for name in ("contacts", "emails", "phones")
    }
    change_log = [
        row
        for row in read_rows(data_dir, "change_log")
        if row["entity_table"] == "contact" and row["modified_at"]
    ]
    changed_ids = {row["entity_id"] for row in change_log}
    individuals = [
        row
        for row in sources["contacts"]
        if row["contact_type"] == "Individual" and row["contact_id"] in changed_ids
    ]
    active_ids = sorted(
        (row["contact_id"],) for row in individuals if not row["is_deleted"]
    )

    loaded_df = scheduled.sync_first_load(spark, data_dir, str(tmp_path))
    state = JobState(spark, tmp_path)
    assert collect_sorted_tuples(loaded_df, "contact_id") == active_ids
    assert_same_rows(
        loaded_df.select("contact_id", "remote_id"),
        collect_sorted_tuples(state.read("id_map"), "contact_id", "remote_id"),
    )
    assert loaded_df.filter(length("remote_id") == 32).select(
        "remote_id"
    ).distinct().count() == len(active_ids)
    assert get_watermark(state) == max(
        (row["modified_at"] for row in change_log), default=extract.INITIAL_WATERMARK
    )

    synced_dir = make_tables(
        **sources,
        id_map=collect_dicts(state.read("id_map")),
        directory_entries=collect_dicts(state.read("directory")),
    )
    assert (
        collect_sorted_tuples(
            directory_drift_audit(spark, synced_dir).filter("status = 'in_sync'"),
            "contact_id",
        )
        == active_ids
    )

    assert collect_sorted_tuples(
        scheduled.sync_first_load(spark, data_dir, str(tmp_path), now=NOW + HOUR)
    ) == collect_sorted_tuples(loaded_df)
    assert collect_sorted_tuples(
        JobState(spark, tmp_path).history("runs"), "run_no", "processed"
    ) == [(1, len(individuals)), (2, 0)]


def test_audits_pass_after_full_reconcile(spark, data_dir, make_tables, tmp_path):
    scheduled.sync_full_reconcile(spark, data_dir, str(tmp_path))
    state = JobState(spark, tmp_path)
    sources = {
        name: read_rows(data_dir, name) for name in ("contacts", "emails", "phones")
    }
    synced_dir = make_tables(
        **sources,
        id_map=collect_dicts(state.read("id_map")),
        directory_entries=collect_dicts(state.read("directory")),
    )

    assert (
        directory_drift_audit(spark, synced_dir).filter("status <> 'in_sync'").count()
        == 0
    )
    assert sync_blind_spots(spark, synced_dir).count() == 0
    assert (
        scheduled.sync_full_reconcile(
            spark, data_dir, str(tmp_path), now=NOW + HOUR
        ).count()
        == 0
    )


def test_group_repair_supersedes_backlog(spark, make_tables):
    data_dir = make_tables(
        contacts=map(person, (1, 2)),
        group_members=members(1),
        sync_queue=[queued(1, 2)],
    )
    state = open_sync_state(spark, adopt={"queue": f"{data_dir}/sync_queue.parquet"})
    sync_once(
        scan_sources(spark, data_dir), state, SyncConfig(SCOPE, [1]), NOW, repair=True
    )

    assert collect_sorted_tuples(state.read("directory"), "name.family") == [("L1",)]
    assert collect_sorted_tuples(state.history("runs"), "processed", "remaining") == [
        (3, 0)
    ]


def test_repair_rejects_remote_directory_target(spark, every_case):
    config = SyncConfig(SCOPE, target=RemoteDirectory(endpoint=None, connect=None))
    with pytest.raises(ValueError, match="repair"):
        sync_once(
            scan_sources(spark, every_case),
            open_sync_state(spark),
            config,
            NOW,
            repair=True,
        )


def test_backpressure_holds_watermark_until_queue_is_below_refill_threshold(
    spark, make_tables
):
    assert can_refill(149, 50) and not can_refill(150, 50) and can_refill(10**9, None)

    contacts = list(map(person, range(1, 10)))
    change_log = list(map(logged, range(1, 9)))
    config = SyncConfig(SCOPE, max_processed=2)
    state = open_sync_state(spark)
    sync_once(
        scan_sources(spark, make_tables(contacts=contacts, change_log=change_log)),
        state,
        config,
        NOW,
    )
    updated_sources = scan_sources(
        spark, make_tables(contacts=contacts, change_log=[*change_log, logged(9, 7)])
    )
    for run in range(1, 6):
        sync_once(updated_sources, state, config, NOW + run * HOUR)

    old_watermark = WATERMARK + HOUR
    new_watermark = WATERMARK + 7 * HOUR
    assert collect_sorted_tuples(
        state.history("runs"), "run_no", "refilled", "mark", "processed", "remaining"
    ) == [
        (1, True, old_watermark, 2, 6),
        (2, False, old_watermark, 2, 4),
        (3, True, new_watermark, 2, 3),
        (4, True, new_watermark, 2, 1),
        (5, True, new_watermark, 1, 0),
        (6, True, new_watermark, 0, 0),
    ]
    assert collect_sorted_tuples(state.read("directory"), "name.family") == [
        (f"L{i}",) for i in range(1, 10)
    ]


def test_remote_ids_propagate_across_batches(spark, make_tables, tmp_path):
    queue_rows = [
        queued(1, 7),
        queued(2, 7),
        queued(3, 7, is_deleted=True),
        queued(4, 7, remote_id="stale", last_name="Back"),
    ]
    data_dir = make_tables(sync_queue=queue_rows)
    with pytest.raises(Stopped), stop_before_commit(
        lambda values: values.get("run_no") == 3
    ):
        scheduled.sync_drain_backlog(spark, data_dir, str(tmp_path))
    runs_df = scheduled.sync_drain_backlog(spark, data_dir, str(tmp_path))

    assert collect_sorted_tuples(runs_df, "run_no", *COUNT_FIELDS) == [
        (1, 1, 0, 0, 1),
        (2, 0, 1, 0, 1),
        (3, 0, 0, 1, 1),
        (4, 1, 0, 0, 1),
    ]
    state = JobState(spark, tmp_path)
    entry_ids = [
        entry_id
        for _, entry_id in collect_sorted_tuples(
            state.history("outcomes"), "run_no", "entry_id"
        )
    ]
    assert entry_ids[0] == entry_ids[1] == entry_ids[2] != entry_ids[3]
    assert collect_sorted_tuples(
        state.read("directory"), "remote_id", "name.family"
    ) == [(entry_ids[3], "Back")]
    assert collect_sorted_tuples(state.read("id_map"), "contact_id", "remote_id") == [
        (7, entry_ids[3])
    ]


def test_small_batch_writes_only_changed_rows_of_large_queue(
    spark, make_tables, tmp_path
):
    queue_head = [queued(1, 1), queued(2, 2, remote_id="gone")]
    data_dir = make_tables(
        sync_queue=[*queue_head, *(queued(i, i) for i in range(3, 40)), queued(40, 1)]
    )
    scheduled.sync_all_contacts(spark, data_dir, str(tmp_path), max_processed=2)

    state = JobState(spark, tmp_path)
    [(new_remote_id,)] = collect_sorted_tuples(state.read("id_map"), "remote_id")
    unchanged_rows = [(i, None, None) for i in range(3, 40)]
    remaining_rows = collect_sorted_tuples(
        state.read("queue"), "queue_id", "remote_id", "attempts"
    )
    assert remaining_rows == [
        (2, "gone", 1),
        *unchanged_rows,
        (40, new_remote_id, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/queue/*").count() == 3


def test_small_change_does_not_rewrite_large_directory(spark, make_tables, tmp_path):
    contact_ids = range(1, 30)
    entries = [{"remote_id": f"r{i}"} for i in contact_ids]
    queue_rows = [
        queued(1, 1, remote_id="r1", last_name="New"),
        queued(2, 2, remote_id="r2", is_deleted=True),
    ]
    data_dir = make_tables(
        id_map=map(mapping, contact_ids),
        directory_entries=entries,
        sync_queue=queue_rows,
    )
    scheduled.sync_all_contacts(spark, data_dir, str(tmp_path))

    state = JobState(spark, tmp_path)
    family_names = dict(
        collect_sorted_tuples(state.read("directory"), "remote_id", "name.family")
    )
    assert family_names == {"r1": "New"} | {f"r{i}": None for i in contact_ids[2:]}
    assert dict(
        collect_sorted_tuples(state.read("id_map"), "contact_id", "synced_at")
    ) == {1: NOW} | dict.fromkeys(contact_ids[2:], WATERMARK)
    assert [
        spark.read.parquet(f"{tmp_path}/{name}/*").count()
        for name in ("directory", "id_map")
    ] == [2, 2]


def test_contact_ids_are_enqueued_in_order_across_int64_range(
    spark, make_tables, tiny_slices, tmp_path
):
    contact_ids = [-(2**63), *range(-5, 5), 2**63 - 1]
    scheduled.extract_changed_contacts(
        spark,
        make_tables(
            contacts=map(person, contact_ids), change_log=map(logged, contact_ids)
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(
        JobState(spark, tmp_path).read("queue"), "queue_id", "contact_id"
    ) == list(enumerate(contact_ids, 1))


def test_lookback_captures_late_arriving_row_without_rewinding_watermark(
    spark, make_tables
):
    sources = scan_sources(
        spark,
        make_tables(
            contacts=map(person, (1, 2)), change_log=[logged(1, -0.5), logged(2, -1)]
        ),
    )
    state = open_sync_state(spark, mark=WATERMARK)

    assert collect_sorted_tuples(
        sync_once(sources, state, SyncConfig(SCOPE, lookback=HOUR), NOW), "contact_id"
    ) == [(1,)]
    assert get_watermark(state) == WATERMARK


def test_empty_group_sync_aborts_when_max_deletes_exceeded(spark, every_case):
    state = open_sync_state(
        spark, mark=WATERMARK, adopt={"id_map": f"{every_case}/id_map.parquet"}
    )
    with pytest.raises(TooManyDeletes, match="8 deletes"):
        sync_once(
            scan_sources(spark, every_case),
            state,
            SyncConfig(SCOPE, [99], max_deletes=7),
            NOW,
        )

    assert state.read("queue").count() == 0 and get_watermark(state) == WATERMARK


@pytest.mark.parametrize(
    "settings",
    [
        {"scope": ""},
        {"scope": " "},
        {"group_ids": []},
        {"group_ids": "1,2"},
        {"max_processed": -1},
        {"now": datetime(2024, 2, 1)},
    ],
    ids=str,
)
def test_rejects_invalid_settings(spark, folders, settings):
    with pytest.raises(ValueError):
        scheduled.sync_group(spark, folders["empty"], **settings)
