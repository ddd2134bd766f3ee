"""Reconcile contacts against the directory to find changes to send, without using the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rosterflow.functions.contacts import extract_contact_id
from rosterflow.operators.changes import union_all
from rosterflow.operators.ordering import first_per_key
from rosterflow.operators.sync.extract import (
    contact_snapshot,
    live_people,
    tombstones,
    with_remote_id,
)
from rosterflow.operators.sync.id_map import usable_mappings
from rosterflow.operators.sync.payloads import PROFILE_URL, directory_entries
from rosterflow.sources.tables import Sources


def sound_mappings(
    id_map: DataFrame,
    directory: DataFrame,
    contacts: DataFrame,
    profile_url: str = PROFILE_URL,
) -> DataFrame:
    """Return mappings to existing entries, with an ``is_adopted`` flag. A shared entry maps to the lowest contact id.

    An active person with no entry is matched to the first unmapped entry whose profile URL references them, and
    flagged as adopted. Such an entry comes from a create that was never recorded, so another create would duplicate it.
    """
    unique_mappings = first_per_key(
        usable_mappings(id_map), ["remote_id"], ["contact_id"]
    )
    linked_id = extract_contact_id("profile_url", profile_url).alias("linked_id")
    entries = usable_mappings(directory).select("remote_id", linked_id)
    candidates = entries.join(unique_mappings, "remote_id", "left").withColumns(
        {
            "is_adopted": col("contact_id").isNull(),
            "contact_id": coalesce("contact_id", "linked_id"),
        }
    )
    best_matches = first_per_key(
        candidates.filter(col("contact_id").isNotNull()),
        ["contact_id"],
        ["is_adopted", "remote_id"],
    )
    active_people = live_people(contacts).select(
        "contact_id", lit(True).alias("is_live")
    )
    valid_mappings = best_matches.join(active_people, "contact_id", "left").filter(
        "is_live OR NOT is_adopted"
    )
    return valid_mappings.select(*id_map.columns, "is_adopted")


def build_repair_snapshots(
    sources: Sources,
    directory: DataFrame,
    queue: DataFrame,
    profile_url: str = PROFILE_URL,
) -> DataFrame:
    """Build snapshots for active people who need syncing, and tombstones for mapped or queued contacts not active.

    The id map must come from :func:`sound_mappings`. A person is included if "unmapped", "adopted", or "stale" in any
    entry field. People still "queued" are also included, since their older rows would otherwise overwrite the entry.
    """
    active_people = live_people(sources.contacts)
    queued = queue.groupBy("contact_id").agg(lit(True).alias("is_queued"))
    mapped_or_queued = sources.id_map.join(queued, "contact_id", "full")
    snapshots = contact_snapshot(
        with_remote_id(active_people, sources.id_map), sources.emails, sources.phones
    )
    expected = directory_entries(
        snapshots, profile_url, "contact_id", struct("*").alias("snapshot")
    )

    entry = struct(*directory.drop("remote_id").columns)
    comparison = expected.join(
        mapped_or_queued.drop("remote_id"), "contact_id", "left"
    ).join(
        sources.id_map.join(directory, "remote_id").select(
            "contact_id", entry.alias("stored")
        ),
        "contact_id",
        "left",
    )
    reason = (
        when(col("remote_id").isNull(), "unmapped")
        .when(col("is_adopted"), "adopted")
        .when(entry != col("stored"), "stale")
        .when(col("is_queued"), "queued")
    )
    upserts = comparison.select("snapshot.*", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
    return union_all(
        upserts,
        tombstones(mapped_or_queued.join(active_people, "contact_id", "left_anti")),
    )
