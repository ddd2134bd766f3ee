"""Maintain the id map, which stores each contact's remote directory id and last sync time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterflow.functions.text import PLACEHOLDERS
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import as_upserts, as_deletes, union_all
from rosterflow.operators.skew import lookup


def usable_mappings(id_map: DataFrame) -> DataFrame:
    """Return mappings whose remote id is neither null nor a placeholder."""
    return id_map.filter(~col("remote_id").isin(*PLACEHOLDERS))


def id_map_insert(id_map: DataFrame, created: DataFrame, now: datetime) -> DataFrame:
    """Build the change set that maps newly created contacts. Existing valid mappings are not overwritten."""
    unmapped = created.join(
        usable_mappings(id_map).select("contact_id"), "contact_id", "left_anti"
    )
    return as_upserts(
        unmapped.select(
            "contact_id",
            col("entry_id").alias("remote_id"),
            timestamp_literal(now).alias("synced_at"),
        )
    )


def id_map_touch(id_map: DataFrame, updated: DataFrame, now: datetime) -> DataFrame:
    """Build the change set that refreshes ``synced_at`` for every contact mapped to an updated entry."""
    matched = lookup(
        usable_mappings(id_map),
        updated.select("remote_id").distinct(),
        ["remote_id"],
        "left_semi",
    )
    return as_upserts(matched.withColumn("synced_at", timestamp_literal(now)))


def id_map_delete(deleted: DataFrame) -> DataFrame:
    """Build the change set that removes the mappings of deleted contacts."""
    return as_deletes(deleted.select("contact_id"))


def id_map_changes(id_map: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Build the change set, keyed by ``contact_id``, for a run with one outcome per contact."""
    created, updated, deleted = (
        outcomes.filter(col("ok") & (col("action") == action))
        for action in ("create", "update", "delete")
    )
    refreshed = id_map_touch(id_map, updated, now).join(
        deleted.select("contact_id"), "contact_id", "left_anti"
    )
    return union_all(
        id_map_insert(id_map, created, now), refreshed, id_map_delete(deleted)
    )
