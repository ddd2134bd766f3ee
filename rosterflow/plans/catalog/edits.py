"""Bulk edits of entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.operators.feeds.edits import (
    evaluate_conditional_writes,
    dry_run,
    apply_entry_edits,
)
from rosterflow.sources.tables import read_tables
from rosterflow.storage.scratch import materialize
from rosterflow.storage.state import publish


def entry_conditional_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply entry commands in order with optimistic concurrency control, rejecting updates based on a stale version.

    Returns each command's outcome. Writes the tables ``entries`` and ``refused``.
    """
    entries, commands = read_tables(spark, data_dir, "feed_entries", "edit_commands")
    outcomes = materialize(
        evaluate_conditional_writes(entries, commands), "edit-outcomes"
    ).rows
    publish(
        spark,
        output_dir,
        entries=apply_entry_edits(entries, outcomes),
        refused=outcomes.filter(col("outcome") != "applied"),
    )
    return outcomes.select("command_id", "target", "outcome", "title_after")


def entry_edits_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each entry command in isolation, without applying any changes."""
    return dry_run(*read_tables(spark, data_dir, "feed_entries", "edit_commands"))
