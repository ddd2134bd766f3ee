"""Test the jobs that process stored HTTP responses against a row-by-row reference implementation."""

from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from rosterflow.operators.sync.rejections import score_rejection_risk
from rosterflow.plans.sync import recovery
from rosterflow.sources.schemas import SYNC_QUEUE
from rosterflow.sources.tables import read_table
from rosterflow.storage.state import JobState
from tests.support import dom
from tests.support.people import queued
from tests.support.tables import (
    assert_same_rows,
    at,
    read_distinct_rows,
    read_rows,
    collect_sorted_tuples,
)


def is_success(response):
    return 100 <= (response["status"] or 0) <= 299


def successes(data_dir):
    """Yield ``(response, queue_row, new_id)`` for successful responses that match a queue row, in arrival order."""
    queue = {row["queue_id"]: row for row in read_rows(data_dir, "sync_queue")}
    for response in read_distinct_rows(data_dir, "http_responses"):
        if is_success(response) and response["queue_id"] in queue:
            entry = dom.parse_root(response["body"], dom.ATOM, "entry")
            yield response, queue[response["queue_id"]], dom.tail(
                dom.last_text(entry, dom.ATOM, "id"), "/"
            )


def answer(response_id, method, queue_id, status=200, new_id=None):
    body = new_id and f'<entry xmlns="urn:example:atom"><id>base/{new_id}</id></entry>'
    received_at = at("2024-01-29") + timedelta(hours=response_id)
    return dict(
        response_id=response_id,
        received_at=received_at,
        method=method,
        status=status,
        body=body,
        queue_id=queue_id,
    )


def test_resume_id_map_matches_reference(spark, data_dir, tmp_path):
    id_map = {
        row["contact_id"]: (row["remote_id"], row["synced_at"])
        for row in read_rows(data_dir, "id_map")
    }
    unreadable_creates = []
    for response, row, new_id in successes(data_dir):
        if response["method"] == "POST" and new_id:
            id_map.setdefault(row["contact_id"], (new_id, response["received_at"]))
        elif response["method"] == "POST":
            unreadable_creates.append((response["response_id"],))
        elif response["method"] == "DELETE":
            id_map.pop(row["contact_id"], None)
        elif response["method"] == "PUT" and row["remote_id"] is not None:
            updated_ids = [
                contact_id
                for contact_id, (remote_id, _) in id_map.items()
                if remote_id == row["remote_id"]
            ]
            id_map |= dict.fromkeys(
                updated_ids, (row["remote_id"], response["received_at"])
            )

    resumed_df = recovery.sync_resume_id_map(spark, data_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, [(contact_id, *mapping) for contact_id, mapping in id_map.items()]
    )
    assert_same_rows(
        JobState(spark, tmp_path).read("unreadable_creates").select("response_id"),
        unreadable_creates,
    )


def test_rerun_applies_only_new_responses(spark, make_tables, tmp_path):
    queue = [queued(1, 7), queued(2, 8), queued(3, 7, remote_id="a")]
    initial_responses = [answer(1, "POST", 1, new_id="a"), answer(2, "POST", 2)]
    first_dir = make_tables(sync_queue=queue, http_responses=initial_responses)
    second_dir = make_tables(
        sync_queue=queue, http_responses=[*initial_responses, answer(3, "PUT", 3)]
    )

    for _ in range(2):
        assert collect_sorted_tuples(
            recovery.sync_resume_id_map(spark, first_dir, str(tmp_path))
        ) == [(7, "a", at("2024-01-29T01:00"))]
    assert collect_sorted_tuples(
        recovery.sync_resume_id_map(spark, second_dir, str(tmp_path))
    ) == [(7, "a", at("2024-01-29T03:00"))]
    assert JobState(spark, tmp_path).read("unreadable_creates").count() == 1


def test_resume_queue_matches_reference(spark, data_dir, tmp_path):
    delivered_ids, id_changes = set(), {}
    for response, row, new_id in successes(data_dir):
        if response["method"] == "POST" and not new_id:
            continue
        delivered_ids.add(row["queue_id"])
        if response["method"] in ("POST", "DELETE"):
            id_changes[row["contact_id"]] = (
                (new_id, "filled")
                if response["method"] == "POST"
                else (None, "cleared")
            )
    pending_rows = [
        row
        for row in read_rows(data_dir, "sync_queue")
        if row["queue_id"] not in delivered_ids
    ]
    for row in pending_rows:
        row["remote_id"], row["id_change"] = id_changes.get(
            row["contact_id"], (row["remote_id"], "kept")
        )

    report_df = recovery.sync_resume_queue(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report_df,
        [[row[column] for column in report_df.columns] for row in pending_rows],
    )
    assert_same_rows(
        JobState(spark, tmp_path).read("queue"), [row.values() for row in pending_rows]
    )


def test_response_errors_match_reference(spark, data_dir):
    expected = []
    for response in (
        row
        for row in read_distinct_rows(data_dir, "http_responses")
        if not is_success(row)
    ):
        kind = {3: "redirect", 4: "error", 5: "error"}.get(
            (response["status"] or 0) // 100, "none"
        )
        error_elements = (
            dom.children(dom.parse_root(response["body"], None, "errors"))
            if kind == "error"
            else []
        )
        errors = {dom.attribute(error, "errorCode"): error for error in error_elements}
        for code, error in (errors if errors and all(errors) else {None: None}).items():
            expected.append(
                (
                    response["response_id"],
                    kind,
                    code,
                    dom.attribute(error, "reason"),
                    dom.attribute(error, "invalidInput"),
                )
            )

    assert_same_rows(recovery.response_errors(spark, data_dir), expected)


def test_retries_are_requeued_and_dead_letters_keep_last_response(
    spark, make_tables, tmp_path
):
    last_response = answer(5, "POST", 3, 400) | {"body": "refused"}
    responses = [
        answer(1, "POST", 1),
        answer(2, "POST", 2, None),
        answer(3, "POST", 3, 500),
        answer(4, "POST", 3, 302),
        last_response,
        last_response,
    ]
    data_dir = make_tables(
        sync_queue=[queued(queue_id, 9) for queue_id in (1, 2, 3, 4)],
        http_responses=responses,
    )
    recovery.retry_dead_letters(spark, data_dir, str(tmp_path))

    state = JobState(spark, tmp_path)
    assert state.read("queue").columns == [*SYNC_QUEUE.names, "attempts"]
    assert collect_sorted_tuples(state.read("queue"), "queue_id", "attempts") == [
        (2, 1),
        (4, 0),
    ]
    actual = collect_sorted_tuples(
        state.read("dead_letters"), "queue_id", "attempts", "last_status", "last_body"
    )
    assert actual == [(3, 3, 400, "refused")]


def get_rejection_flags(responses):
    """Map each accepted or rejected queue ID to whether it was ever rejected (HTTP 400)."""
    accepted = {
        response["queue_id"]: False for response in responses if is_success(response)
    }
    return accepted | {
        response["queue_id"]: True
        for response in responses
        if response["status"] == 400
    }


def test_rejection_model_scores_all_unlabeled_non_deleted_rows(spark, data_dir):
    training_labels = get_rejection_flags(
        [
            row
            for row in read_rows(data_dir, "http_responses")
            if row["received_at"] < recovery.TRAINING_CUTOFF
        ]
    )
    risks = dict(
        collect_sorted_tuples(recovery.delivery_rejection_model(spark, data_dir))
    )

    assert (
        risks.keys()
        == {
            row["queue_id"]
            for row in read_rows(data_dir, "sync_queue")
            if not row["is_deleted"]
        }
        - training_labels.keys()
    )
    assert all(0 <= risk <= 1 for risk in risks.values())


def test_rejection_model_predicts_holdout_without_leakage(
    spark, sample_root, make_tables, tmp_path
):
    data_dir = str(sample_root / "sf0.1")
    responses = read_rows(data_dir, "http_responses")
    risks = dict(
        collect_sorted_tuples(
            recovery.delivery_rejection_model(spark, data_dir, str(tmp_path))
        )
    )

    labels = get_rejection_flags(responses)
    rejected, accepted = (
        [risk for queue_id, risk in risks.items() if labels.get(queue_id) is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in rejected
        for neg_score in accepted
    )
    assert min(len(rejected), len(accepted)) >= 50 and auc >= 0.8

    training_responses = [
        row for row in responses if row["received_at"] < recovery.TRAINING_CUTOFF
    ]
    training_dir = make_tables(
        sync_queue=read_rows(data_dir, "sync_queue")[::-1],
        http_responses=training_responses,
    )
    assert (
        dict(
            collect_sorted_tuples(
                recovery.delivery_rejection_model(spark, training_dir)
            )
        )
        == risks
    )

    masked_ids_df = read_table(spark, data_dir, "sync_queue").withColumns(
        {"contact_id": lit(0), "remote_id": lit("other")}
    )
    rescored = dict(
        collect_sorted_tuples(
            score_rejection_risk(
                masked_ids_df, JobState(spark, tmp_path).read("model")
            ),
            "queue_id",
            "risk",
        )
    )
    assert {queue_id: rescored[queue_id] for queue_id in risks} == pytest.approx(risks)
