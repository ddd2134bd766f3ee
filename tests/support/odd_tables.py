"""Edge-case tables that satisfy only the input constraints: unique ids and a few non-nullable columns.

Everything else is deliberately corrupted for testing, with nulls at any nesting level, edge-case strings, hot keys
that cover a third of the rows, many duplicates, negative ids and shuffled row order.
"""

from itertools import count, cycle
from random import Random

from rosterflow.operators import graphs, running, skew
from tests.support import odd_values as odd
from tests.support.tables import at, read_distinct_rows, read_rows

NON_NULLABLE_COLUMNS = {
    "contacts": ["contact_id", "is_deleted"],
    "emails": ["email_id"],
    "phones": ["phone_id"],
    "change_log": ["log_id", "entity_table", "entity_id"],
    "group_members": ["group_id", "contact_id"],
    "id_map": ["contact_id"],
    "sync_queue": ["queue_id", "contact_id", "is_deleted"],
    "directory_entries": ["remote_id"],
    "http_responses": ["response_id", "received_at", "method"],
    "feed_entries": ["entry_id", "kind", "owner", "updated"],
    "sheet_rows": ["change_id", "sheet_id", "action"],
    "edit_commands": ["command_id", "issued_at", "object_type", "action"],
}
SKEWED_COLUMNS = {
    "emails": ["contact_id", "email"],
    "phones": ["contact_id"],
    "change_log": ["entity_id", "modified_at"],
    "group_members": ["contact_id"],
    "id_map": ["remote_id"],
    "sync_queue": ["contact_id", "remote_id"],
    "directory_entries": ["profile_url"],
    "http_responses": ["queue_id"],
    "feed_entries": ["owner", "parent_id", "published", "updated"],
    "sheet_rows": ["sheet_id", "row_no"],
    "edit_commands": ["target"],
}
TABLES_WITH_DUPLICATES = (
    "change_log",
    "group_members",
    "http_responses",
    "edit_commands",
)
_ID_OFFSETS = {
    "contact_id": 50,
    "entity_id": 50,
    "queue_id": 5_000,
    "log_id": 1_000,
    "response_id": 100,
    "command_id": 100,
}


def lower_hot_key_threshold(monkeypatch):
    """Treat keys with only a few rows as hot, so small tables exercise the code paths meant for large ones."""
    monkeypatch.setattr(skew, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(skew, "SAMPLES_PER_PIECE", 3)
    monkeypatch.setattr(skew, "_will_be_broadcast", lambda df: False)
    monkeypatch.setattr(running, "MAX_TOP_K", 3)
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 1)


def build_edge_case_tables(sample_dir, seed=1):
    """Return edge-case rows for every input table, derived from the small sample dataset in `sample_dir`."""
    rng = Random(seed)
    tables = {
        table_name: _make_corrupted_rows(sample_dir, table_name, rng)
        for table_name in NON_NULLABLE_COLUMNS
    }
    for table_name, rows in _make_edge_case_rows(tables["sync_queue"]).items():
        tables[table_name] += rows
    for table_name, rows in tables.items():
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
    return tables


def _make_corrupted_rows(sample_dir, table, rng):
    rows = (
        read_rows(sample_dir, table)
        if table == "group_members"
        else read_distinct_rows(sample_dir, table)
    )
    for column in SKEWED_COLUMNS.get(table, []):
        hot_key = rng.choice([row[column] for row in rows if row[column] is not None])
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    for row in rows:
        for column, value in row.items():
            if column in _ID_OFFSETS and value is not None:
                value -= _ID_OFFSETS[column]
            row[column] = (
                value
                if column in NON_NULLABLE_COLUMNS[table]
                else _maybe_corrupt_value(value, rng)
            )
    return rows


def _maybe_corrupt_value(value, rng):
    if rng.random() < 0.05:
        return None
    if isinstance(value, dict):
        return {field: _maybe_corrupt_value(item, rng) for field, item in value.items()}
    if isinstance(value, list):
        return [
            _maybe_corrupt_value(item, rng)
            for item in value + value[: rng.random() < 0.1]
        ]
    return (
        rng.choice(odd.TEXTS)
        if isinstance(value, str) and rng.random() < 0.05
        else value
    )


def _make_edge_case_rows(sync_queue_rows):
    ids, timestamp = count(10**12), at("2024-01-30")
    queue_ids = cycle(row["queue_id"] for row in sync_queue_rows)

    def make_feed_row(kind, **fields):
        return {
            "entry_id": f"odd-{next(ids)}",
            "kind": kind,
            "owner": "odd",
            "updated": timestamp,
            **fields,
        }

    def make_http_row(method, status, body, **fields):
        return {
            "response_id": next(ids),
            "received_at": timestamp,
            "method": method,
            "status": status,
            "body": body,
            **fields,
        }

    def make_offer_attributes(price):
        attributes = {"item_type": "products", "condition": "new", "price": price}
        return [
            {"name": name, "type": "text", "value": value}
            for name, value in attributes.items()
        ]

    def make_priced_sheet_row(row_no, numeric_text):
        cells = [
            {"col_no": 702 + row_no, "name": "quantity", "text": numeric_text},
            {"col_no": 2**31 - 1, "name": "price", "text": numeric_text},
        ]
        return {
            "change_id": next(ids),
            "sheet_id": -1,
            "action": "fetch",
            "row_no": row_no,
            "cells": cells,
        }

    return {
        "emails": [
            {"email_id": next(ids), "email": f"a@b@{host}"} for host in odd.HOSTS
        ],
        "sheet_rows": [
            make_priced_sheet_row(row_no, number)
            for row_no, number in enumerate(odd.NUMBERS, -1)
        ],
        "feed_entries": [
            *(make_feed_row("document", content=text) for text in odd.SEARCH_TEXTS),
            *(
                make_feed_row(kind, title=text, summary=text, etag=text)
                for kind, text in zip(cycle(["a/b c", "", "\x07"]), odd.TEXTS)
            ),
            *(make_feed_row("document", date_text=text) for text in odd.DATES),
            *(
                make_feed_row(
                    "document", links=[None, {"rel": "alternate", "href": url}]
                )
                for url in odd.URLS
            ),
            *(make_feed_row("photo", geo_pos=position) for position in odd.POSITIONS),
            *(
                make_feed_row(kind, keywords=keywords)
                for keywords in odd.KEYWORDS
                for kind in ("photo", "video")
            ),
            *(
                make_feed_row("item", attributes=make_offer_attributes(price))
                for price in odd.NUMBERS
            ),
            *(
                make_feed_row("event", event={"recurrence": recurrence})
                for recurrence in odd.RECURRENCES
            ),
            *(make_feed_row("record", content=content) for content in odd.RECORDS),
            make_feed_row("document", title="garden winter", summary="market"),
        ],
        "http_responses": [
            *(make_http_row("GET", 200, body, url=url) for url, body in odd.PAGES),
            *(
                make_http_row("PUT", status, body)
                for body in odd.ERROR_BODIES
                for status in (99, 302, 400, 600)
            ),
            *(
                make_http_row("POST", 201, body, queue_id=next(queue_ids))
                for body in odd.CREATE_BODIES * 4
            ),
        ],
    }
