"""Validate actions against a table-backed directory and build the resulting change sets.

An *outcome* is an action with two additional columns: ``ok``, and ``entry_id``, the id of the target entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rosterflow.operators.changes import REMOVED, as_upserts, union_all
from rosterflow.operators.ordering import Descending, first_per_key
from rosterflow.operators.sync.delivery import request_key
from rosterflow.operators.sync.payloads import PROFILE_URL, directory_entries


def table_outcomes(
    actions: DataFrame, scope: str, directory: DataFrame | None = None
) -> DataFrame:
    """Return the outcome of each action. If ``directory`` is given, updates and deletes of unknown ids fail.

    New entry ids are derived from the scope and queue row, so retrying an interrupted run creates no duplicates.
    """
    outcomes = actions.withColumn("entry_id", coalesce("remote_id", request_key(scope)))
    if directory is None:
        return outcomes.withColumns(
            {"ok": lit(True), "error": lit(None).cast("string")}
        )
    existing_ids = directory.select(
        col("remote_id").alias("entry_id"), lit(True).alias("is_known")
    )
    ok = col("remote_id").isNull() | col("is_known").isNotNull()
    validated = outcomes.join(existing_ids, "entry_id", "left").withColumns(
        {"ok": ok, "error": when(~ok, "no such entry")}
    )
    return validated.select(*outcomes.columns, "ok", "error")


def directory_create(created: DataFrame, profile_url: str = PROFILE_URL) -> DataFrame:
    """Build the change set that inserts an entry for each outcome, keyed by its new id."""
    return as_upserts(
        directory_entries(created.withColumn("remote_id", col("entry_id")), profile_url)
    )


def directory_update_or_delete(
    modified: DataFrame, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Build the change set that overwrites or deletes entries. If contacts share an id, use the latest queue row."""
    latest_per_entry = first_per_key(modified, ["remote_id"], [Descending("queue_id")])
    return directory_entries(
        latest_per_entry, profile_url, col("is_deleted").alias(REMOVED)
    )


def directory_changes(outcomes: DataFrame, profile_url: str = PROFILE_URL) -> DataFrame:
    """Build the change set for the successful outcomes, keyed by ``remote_id``."""
    created = outcomes.filter(col("ok") & (col("action") == "create"))
    modified = outcomes.filter(col("ok") & col("action").isin("update", "delete"))
    return union_all(
        directory_create(created, profile_url),
        directory_update_or_delete(modified, profile_url),
    )
