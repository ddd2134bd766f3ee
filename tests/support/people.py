"""Row builders for small sync test scenarios. All names and addresses are synthetic."""

from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

from rosterflow.plans.defaults import WATERMARK
from rosterflow.storage.state import JobState


def person(contact_id, **values):
    return {
        "contact_id": contact_id,
        "contact_type": "Individual",
        "last_name": f"L{contact_id}",
        "is_deleted": False,
        **values,
    }


def logged(contact_id, hours_after_mark=1, log_id=None, entity_table="contact"):
    modified_at = WATERMARK + timedelta(hours=hours_after_mark)
    return {
        "log_id": log_id or contact_id,
        "entity_table": entity_table,
        "entity_id": contact_id,
        "modified_at": modified_at,
    }


def mapping(contact_id, remote_id=None):
    return {
        "contact_id": contact_id,
        "remote_id": remote_id or f"r{contact_id}",
        "synced_at": WATERMARK,
    }


def queued(queue_id, contact_id, **values):
    return {
        "queue_id": queue_id,
        "contact_id": contact_id,
        "is_deleted": False,
        **values,
    }


def members(*contact_ids):
    return [{"group_id": 1, "contact_id": contact_id} for contact_id in contact_ids]


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_commit(is_fatal):
    """Simulate a crash after all data is written but before it is committed, if ``is_fatal(values)`` is true."""
    original_advance = JobState.advance

    def advance_or_stop(state, tables, logs, values):
        if is_fatal(values):
            raise Stopped
        original_advance(state, tables, logs, values)

    with mock.patch.object(JobState, "advance", advance_or_stop):
        yield
