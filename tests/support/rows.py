"""Builders for partial rows of the feed, worksheet and command tables. All names and addresses are fictional."""

from datetime import timedelta

from rosterflow.plans.defaults import WATERMARK, NOW


def hours_after_watermark(hours):
    return WATERMARK + timedelta(hours=hours)


def entry(entry_id, kind, **values):
    return {
        "entry_id": entry_id,
        "kind": kind,
        "owner": "ann",
        "updated": WATERMARK,
        **values,
    }


def activity(entry_id, owner, kind, at_hour=0, **details):
    return entry(
        entry_id,
        "activity",
        owner=owner,
        updated=hours_after_watermark(at_hour),
        activity={"type": kind, **details},
    )


def make_structs(fields, *rows):
    """Build a list of structs from space-separated field names and value tuples. None stays a null element."""
    return [row and dict(zip(fields.split(), row, strict=False)) for row in rows]


def make_commands(*rows):
    """Build commands with sequential IDs from ``(object_type, action, target[, extra_fields])`` tuples."""
    return [
        {
            "command_id": command_id,
            "issued_at": NOW,
            "object_type": kind,
            "action": action,
            "target": target,
            **dict(*extra),
        }
        for command_id, (kind, action, target, *extra) in enumerate(rows, 1)
    ]


def link(kind, target, member, action="create"):
    return kind, action, target, {"member": member}


def make_sheet_changes(*rows):
    """Build changes to sheet 1 with sequential IDs from ``(action, row_no, cells)`` tuples."""
    return [
        {
            "change_id": change_id,
            "sheet_id": 1,
            "action": action,
            "row_no": row_no,
            "cells": cells,
        }
        for change_id, (action, row_no, cells) in enumerate(rows, 1)
    ]


def make_response(response_id, queue_id, status, method="PUT", **values):
    ids = {"response_id": response_id, "queue_id": queue_id}
    return {
        **ids,
        "received_at": hours_after_watermark(response_id),
        "method": method,
        "status": status,
        **values,
    }
