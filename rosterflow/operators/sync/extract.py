"""Identify the contacts that need syncing and snapshot their current values."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, unix_micros, when

from rosterflow.functions.times import from_micros, timestamp_literal
from rosterflow.operators.changes import union_all
from rosterflow.operators.ordering import first_per_key
from rosterflow.sources.schemas import SNAPSHOT
from rosterflow.sources.tables import Sources
from rosterflow.storage.scratch import MaterializedTable, materialize

PERSON_CONTACT_TYPE = "Individual"
# Watermark for the first run, early enough to cover the entire change log.
INITIAL_WATERMARK = datetime(2000, 1, 1, tzinfo=UTC)
# Maximum number of changed ids to broadcast for filtering the source tables before any shuffle.
MAX_BROADCAST_IDS = 1_000_000
# Larger id sets use a bitmap filter of at most this many 64-bit words instead.
BITMAP_WORDS = 1_999_993


class Extract(NamedTuple):
    """Snapshots to enqueue (each with a ``reason``), their contact id range and the next watermark."""

    changes: DataFrame
    id_range: tuple[int, int]
    next_mark: datetime


def eligible_contacts(
    contacts: DataFrame, contact_type: str = PERSON_CONTACT_TYPE
) -> DataFrame:
    """Return contacts of the synced type. Soft-deleted contacts are included because they produce deletes."""
    return contacts.filter(col("contact_type") == contact_type)


def live_people(contacts: DataFrame) -> DataFrame:
    """Return the active (non-deleted) people, who should exist in the directory."""
    return eligible_contacts(contacts).filter(~col("is_deleted"))


def contact_log(change_log: DataFrame, entity: str = "contact") -> DataFrame:
    """Return the change log rows for contacts as ``(log_id, contact_id, modified_at)``."""
    log_rows = change_log.filter(col("entity_table") == entity)
    return log_rows.select(
        "log_id", col("entity_id").alias("contact_id"), "modified_at"
    )


def changed_since(
    change_log: DataFrame, mark: datetime, entity: str = "contact"
) -> DataFrame:
    """Return the change log rows for contacts that are strictly later than the watermark."""
    return contact_log(change_log, entity).filter(
        col("modified_at") > timestamp_literal(mark)
    )


def latest_changes(log_rows: DataFrame) -> DataFrame:
    """Aggregate the log to one ``(contact_id, last_change)`` row per contact, ahead of any join."""
    return log_rows.groupBy("contact_id").agg(F.max("modified_at").alias("last_change"))


def changed_contacts(contacts: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the rows whose ``contact_id`` appears in ``changed``."""
    return contacts.join(changed, "contact_id", "left_semi")


def flag_changed(contacts: DataFrame, changed: DataFrame) -> DataFrame:
    """Add ``is_changed``, indicating whether each contact appears in the output of :func:`latest_changes`."""
    joined = contacts.join(changed, "contact_id", "left")
    return joined.withColumn("is_changed", col("last_change").isNotNull()).drop(
        "last_change"
    )


def _member_ids(members: DataFrame, group_ids: Sequence[int]) -> DataFrame:
    return (
        members.filter(col("group_id").isin(list(group_ids)))
        .select("contact_id")
        .distinct()
    )


def group_contacts(
    contacts: DataFrame, members: DataFrame, group_ids: Sequence[int]
) -> DataFrame:
    """Return the contacts that belong to any of the groups, without duplicates."""
    return contacts.join(_member_ids(members, group_ids), "contact_id", "left_semi")


def contacts_outside_groups(
    id_map: DataFrame, members: DataFrame, group_ids: Sequence[int]
) -> DataFrame:
    """Return mapped contacts of any type that belong to none of the groups, including purged contacts."""
    mapped = id_map.filter(col("remote_id").isNotNull())
    return mapped.join(_member_ids(members, group_ids), "contact_id", "left_anti")


def first_per_contact(rows: DataFrame, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each contact."""
    return first_per_key(rows, ["contact_id"], [order_by])


def with_primary_email(contacts: DataFrame, emails: DataFrame) -> DataFrame:
    """Add the primary email, using the oldest if there are several. Never falls back to a non-primary email."""
    primary = first_per_contact(
        emails.filter("is_primary AND contact_id IS NOT NULL"), "email_id"
    ).drop("email_id")
    renamed = primary.withColumnsRenamed(
        {name: f"email_{name}" for name in ("location_id", "is_primary")}
    )
    return contacts.join(renamed, "contact_id", "left")


def with_primary_phone(contacts: DataFrame, phones: DataFrame) -> DataFrame:
    """Add the primary phone, using the oldest if there are several. Never falls back to a non-primary phone."""
    primary = first_per_contact(
        phones.filter("is_primary AND contact_id IS NOT NULL"), "phone_id"
    ).drop("phone_id")
    renamed = primary.withColumnsRenamed(
        {name: f"phone_{name}" for name in ("type_id", "location_id", "is_primary")}
    )
    return contacts.join(renamed, "contact_id", "left")


def with_remote_id(contacts: DataFrame, id_map: DataFrame) -> DataFrame:
    """Add ``remote_id``, the contact's id in the directory, or null if it was never synced."""
    return contacts.join(id_map.select("contact_id", "remote_id"), "contact_id", "left")


def needs_reconcile(members: DataFrame) -> DataFrame:
    """Return members whose directory entry may be out of sync, each with the first matching ``reason``."""
    is_mapped = col("remote_id").isNotNull()
    reason = (
        when(col("is_changed"), "changed")
        .when(~col("is_deleted") & ~is_mapped, "unmapped")
        .when(col("is_deleted") & is_mapped, "still_mapped")
    )
    return members.withColumn("reason", reason).filter(col("reason").isNotNull())


def contact_snapshot(
    contacts: DataFrame, emails: DataFrame, phones: DataFrame, *kept: str
) -> DataFrame:
    """Build snapshots with the queue columns plus those in ``kept``. ``contacts`` must include ``remote_id``."""
    return with_primary_phone(with_primary_email(contacts, emails), phones).select(
        *SNAPSHOT.names, *kept
    )


def tombstones(non_members: DataFrame) -> DataFrame:
    """Build tombstone snapshots: delete markers with ``contact_id`` and ``remote_id`` but no field values."""
    return non_members.select(
        "contact_id",
        "remote_id",
        lit(True).alias("is_deleted"),
        lit("leaver").alias("reason"),
    )


def group_change_set(
    sources: Sources, changed: DataFrame, group_ids: Sequence[int]
) -> DataFrame:
    """Union the members to reconcile (no email or phone yet) with non-member tombstones. The sets are disjoint."""
    members = group_contacts(
        eligible_contacts(sources.contacts), sources.group_members, group_ids
    )
    pending = needs_reconcile(
        with_remote_id(flag_changed(members, changed), sources.id_map)
    )
    return union_all(
        pending,
        tombstones(
            contacts_outside_groups(sources.id_map, sources.group_members, group_ids)
        ),
    )


def _materialize_with_id_range(
    rows: DataFrame, label: str, **metrics: Column
) -> MaterializedTable:
    return materialize(
        rows, label, lowest=F.min("contact_id"), highest=F.max("contact_id"), **metrics
    )


def _id_range(pending: MaterializedTable) -> tuple[int, int]:
    return pending.metrics["lowest"] or 0, pending.metrics["highest"] or 0


def _prefilter_contacts(df: DataFrame, pending: MaterializedTable) -> DataFrame:
    """Filter ``df`` to the pending contacts without shuffling it. The result may include false positives."""
    in_range = df.filter(col("contact_id").between(*_id_range(pending)))
    if pending.size <= MAX_BROADCAST_IDS:
        return changed_contacts(in_range, broadcast(pending.rows.select("contact_id")))
    word_index = expr(f"pmod(contact_id >> 6, {BITMAP_WORDS})")
    bit_mask = expr("shiftleft(1L, int(contact_id & 63))")
    bitmap = pending.rows.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return in_range.join(broadcast(bitmap), is_set, "left_semi")


def _group_snapshots(sources: Sources, pending: MaterializedTable) -> DataFrame:
    is_non_member = col("reason") == "leaver"
    detail_tables = (
        _prefilter_contacts(table, pending)
        for table in (sources.emails, sources.phones)
    )
    members = contact_snapshot(
        pending.rows.filter(~is_non_member), *detail_tables, "reason"
    )
    return union_all(members, tombstones(pending.rows.filter(is_non_member)))


def _logged_snapshots(sources: Sources, changed: MaterializedTable) -> DataFrame:
    tables = (
        eligible_contacts(sources.contacts),
        sources.id_map,
        sources.emails,
        sources.phones,
    )
    people, id_map, emails, phones = (
        _prefilter_contacts(table, changed) for table in tables
    )
    if changed.size > MAX_BROADCAST_IDS:
        people = changed_contacts(people, changed.rows)
    return contact_snapshot(with_remote_id(people, id_map), emails, phones).withColumn(
        "reason", lit("changed")
    )


def incremental_extract(
    sources: Sources,
    mark: datetime,
    group_ids: Sequence[int] | None = None,
    lookback: timedelta = timedelta(0),
) -> Extract:
    """Extract changes since the watermark ``mark``, for all people or only the groups in ``group_ids``.

    The next watermark is the latest log timestamp seen by this same read, so no change is missed in between.
    ``lookback`` extends the read window before the watermark to capture late-arriving log rows.
    """
    logged_changes = latest_changes(changed_since(sources.change_log, mark - lookback))
    changed = _materialize_with_id_range(
        logged_changes, "changed-contacts", latest=unix_micros(F.max("last_change"))
    )
    next_watermark = (
        max(mark, from_micros(changed.metrics["latest"])) if changed.size else mark
    )
    if group_ids is None:
        return Extract(
            _logged_snapshots(sources, changed), _id_range(changed), next_watermark
        )
    pending = _materialize_with_id_range(
        group_change_set(sources, changed.rows, group_ids), "due-contacts"
    )
    return Extract(
        _group_snapshots(sources, pending), _id_range(pending), next_watermark
    )
