"""Audits of contacts and their corresponding directory entries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.sync import audits
from rosterflow.operators.sync.duplicates import (
    MAX_CONTACTS_PER_KEY,
    duplicate_clusters,
)
from rosterflow.operators.sync.extract import (
    contact_snapshot,
    eligible_contacts,
    with_remote_id,
)
from rosterflow.operators.sync.payloads import PROFILE_URL
from rosterflow.plans.defaults import WATERMARK
from rosterflow.sources.tables import read_tables
from rosterflow.storage.state import publish


def directory_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active person with their directory entry and report the fields that differ."""
    return audits.find_drift(
        *read_tables(
            spark,
            data_dir,
            "contacts",
            "emails",
            "phones",
            "id_map",
            "directory_entries",
        )
    )


def directory_orphans(
    spark: SparkSession, data_dir: str, profile_url: str = PROFILE_URL
) -> DataFrame:
    """List entries that the sync cannot update or delete because they are missing from the id map.

    Each is classified as "foreign" (created manually), "contact_gone", "duplicate" (of a mapped entry) or
    "unbooked" (mapping never recorded).
    """
    return audits.find_orphans(
        *read_tables(spark, data_dir, "directory_entries", "id_map", "contacts"),
        profile_url
    )


def sync_blind_spots(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """List contacts that an incremental sync from the change log will never correct, with the reason."""
    return audits.find_untracked_changes(
        *read_tables(spark, data_dir, "contacts", "id_map", "change_log"), watermark
    )


def primary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List people with multiple or no primary emails or phones, along with the row that the sync selects."""
    return audits.find_primary_conflicts(
        *read_tables(spark, data_dir, "contacts", "emails", "phones")
    )


def queue_width_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List values that exceed the queue's column length limits.

    Writes the affected snapshots, untruncated, to the ``quarantine`` table.
    """
    contacts, emails, phones, id_map = read_tables(
        spark, data_dir, "contacts", "emails", "phones", "id_map"
    )
    snapshots = contact_snapshot(
        with_remote_id(eligible_contacts(contacts), id_map), emails, phones
    )
    quarantine = publish(
        spark, output_dir, quarantine=audits.oversized_snapshots(snapshots)
    ).read("quarantine")
    return audits.width_violations(quarantine)


def group_sync_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the creates and deletes that would result from switching the sync to each group."""
    return audits.group_impact(
        *read_tables(spark, data_dir, "group_members", "contacts", "id_map")
    )


def duplicate_contact_clusters(
    spark: SparkSession, data_dir: str, max_contacts_per_key: int = MAX_CONTACTS_PER_KEY
) -> DataFrame:
    """Cluster likely duplicate contacts, linked directly or transitively by a shared email or phone."""
    return duplicate_clusters(
        *read_tables(spark, data_dir, "contacts", "emails", "phones"),
        max_contacts_per_key
    )
