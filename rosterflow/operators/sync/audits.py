"""Consistency checks across the contact database, the id map and the directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    substring,
    when,
)

from rosterflow.functions.contacts import extract_contact_id, phone_text
from rosterflow.functions.text import null_if_empty, null_if_placeholder
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import union_all
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.extract import (
    PERSON_CONTACT_TYPE,
    contact_log,
    eligible_contacts,
    latest_changes,
    live_people,
    with_primary_email,
    with_primary_phone,
)
from rosterflow.operators.sync.id_map import usable_mappings
from rosterflow.operators.sync.payloads import PROFILE_URL

# Declared widths of the queue's text columns, in characters.
QUEUE_WIDTHS = {
    "remote_id": 32,
    "first_name": 64,
    "last_name": 64,
    "organization": 128,
    "job_title": 255,
    "email": 64,
    "phone": 32,
    "phone_ext": 32,
}


def find_drift(
    contacts: DataFrame,
    emails: DataFrame,
    phones: DataFrame,
    id_map: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """Classify each active person as "unmapped", "missing", "stale" or "in_sync", and list the fields that differ."""
    comparisons = {
        "given": (null_if_placeholder("first_name"), "name.given"),
        "family": (null_if_placeholder("last_name"), "name.family"),
        "org": (null_if_placeholder("organization"), "organization.name"),
        "title": (null_if_placeholder("job_title"), "organization.title"),
        "email": (null_if_placeholder("email"), "email.address"),
        "phone": (phone_text(), "phone.text"),
    }
    stored = struct(
        *(col(path).alias(field) for field, (_, path) in comparisons.items())
    ).alias("stored")
    entries = usable_mappings(id_map).join(
        directory.select("remote_id", stored), "remote_id", "left"
    )
    people = with_primary_phone(
        with_primary_email(live_people(contacts), emails), phones
    )

    mismatches = [
        when(~value.eqNullSafe(col("stored")[field]), field)
        for field, (value, _) in comparisons.items()
    ]
    differing_fields = when(
        col("stored").isNotNull(), null_if_empty(concat_ws(",", *mismatches))
    )
    status = (
        when(col("remote_id").isNull(), "unmapped")
        .when(col("stored").isNull(), "missing")
        .when(col("differing").isNotNull(), "stale")
        .otherwise("in_sync")
    )
    compared = people.join(entries, "contact_id", "left").withColumn(
        "differing", differing_fields
    )
    return compared.select(
        "contact_id", "remote_id", status.alias("status"), "differing"
    )


def find_orphans(
    directory: DataFrame,
    id_map: DataFrame,
    contacts: DataFrame,
    profile_url: str = PROFILE_URL,
) -> DataFrame:
    """Return directory entries missing from the id map, classified by the contact their profile URL references."""
    entries = directory.select(
        "remote_id", extract_contact_id("profile_url", profile_url).alias("contact_id")
    )
    orphans = entries.join(
        id_map.select("remote_id").distinct(), "remote_id", "left_anti"
    )
    valid_mappings = id_map.join(
        directory.select("remote_id"), "remote_id", "left_semi"
    )
    contact_states = contacts.select(
        "contact_id", (~col("is_deleted")).alias("is_live")
    ).join(
        valid_mappings.select("contact_id", col("remote_id").alias("mapped_remote_id")),
        "contact_id",
        "full",
    )
    orphan_type = (
        when(col("contact_id").isNull(), "foreign")
        .when(~col("is_live").eqNullSafe(True), "contact_gone")
        .when(col("mapped_remote_id").isNotNull(), "duplicate")
        .otherwise("unbooked")
    )
    enriched = lookup(orphans, contact_states, ["contact_id"], like=entries)
    return enriched.select(
        "remote_id", "contact_id", "mapped_remote_id", orphan_type.alias("verdict")
    )


def find_untracked_changes(
    contacts: DataFrame, id_map: DataFrame, change_log: DataFrame, watermark: datetime
) -> DataFrame:
    """Return out-of-sync contacts for which no change log row after the watermark will trigger a sync."""
    last_logged = latest_changes(contact_log(change_log)).withColumnRenamed(
        "last_change", "last_logged"
    )
    flagged = contacts.withColumn(
        "is_person", col("contact_type").eqNullSafe(PERSON_CONTACT_TYPE)
    )
    is_mapped = col("remote_id").isNotNull()
    is_person = col("is_person")
    is_deleted = col("is_deleted")
    no_pending_change = col("last_logged").isNull() | (
        col("last_logged") <= timestamp_literal(watermark)
    )
    reason = (
        when(is_mapped & is_person.isNull(), "purged")
        .when(is_mapped & ~is_person, "retyped")
        .when(is_mapped & is_deleted & no_pending_change, "deleted_unseen")
        .when(~is_mapped & is_person & ~is_deleted & no_pending_change, "never_sent")
    )
    joined = flagged.join(usable_mappings(id_map), "contact_id", "full").join(
        last_logged, "contact_id", "left"
    )
    return joined.select(
        "contact_id", reason.alias("reason"), "remote_id", "last_logged"
    ).filter("reason IS NOT NULL")


def find_primary_conflicts(
    contacts: DataFrame, emails: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return each active person and channel (email or phone) that has rows but not exactly one primary row."""

    def find_channel_conflicts(df: DataFrame, channel: str) -> DataFrame:
        is_primary = col("is_primary")
        counts = df.groupBy("contact_id").agg(
            lit(channel).alias("channel"),
            count("*").alias("total_rows"),
            count_if(is_primary).alias("primary_rows"),
            count_distinct(when(is_primary, col(channel))).alias("distinct_values"),
            F.min(when(is_primary, col(f"{channel}_id"))).alias("chosen_id"),
        )
        return counts.filter(col("primary_rows") != 1).join(
            live_people(contacts).select("contact_id"), "contact_id"
        )

    return union_all(
        find_channel_conflicts(emails, "email"), find_channel_conflicts(phones, "phone")
    )


def oversized_snapshots(
    snapshots: DataFrame, widths: Mapping[str, int] = QUEUE_WIDTHS
) -> DataFrame:
    """Return snapshots in which any value exceeds its column width."""
    return snapshots.filter(
        array_contains(
            array(*(length(name) > width for name, width in widths.items())), True
        )
    )


def width_violations(
    snapshots: DataFrame, widths: Mapping[str, int] = QUEUE_WIDTHS
) -> DataFrame:
    """Return one row per value that exceeds its column width, including the truncated value."""
    checks = [
        struct(
            lit(name).alias("field"),
            lit(width).alias("max_length"),
            length(name).alias("actual_length"),
            substring(name, 1, width).alias("cut_value"),
        )
        for name, width in widths.items()
    ]
    return snapshots.select("contact_id", inline(array(*checks))).filter(
        "actual_length > max_length"
    )


def group_impact(
    members: DataFrame, contacts: DataFrame, id_map: DataFrame
) -> DataFrame:
    """For each group, count the entries that syncing only that group would create, delete and keep.

    Non-member deletes are all mapped contacts minus mapped members, to avoid joining each group to the full id map.
    """
    mapped = usable_mappings(id_map).select("contact_id", lit(True).alias("is_mapped"))
    impact = (
        when(col("is_mapped") & col("is_deleted"), "member_deletes")
        .when(col("is_mapped"), "kept")
        .when(~col("is_deleted"), "creates")
    )
    impacts = (
        eligible_contacts(contacts)
        .join(mapped, "contact_id", "full")
        .select("contact_id", impact.alias("fate"))
    )
    counts = [
        count_if(col("fate") == name).alias(name)
        for name in ("creates", "member_deletes", "kept")
    ]
    groups = lookup(members, impacts, ["contact_id"]).distinct().groupBy("group_id")
    non_member_count = (
        mapped.agg(count("*")).scalar() - col("member_deletes") - col("kept")
    )
    return groups.agg(count("*").alias("members"), *counts).select(
        "group_id",
        "members",
        "creates",
        "member_deletes",
        non_member_count.alias("leaver_deletes"),
        "kept",
    )
