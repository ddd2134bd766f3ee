"""Streaming sync: each micro-batch of the change log is processed as one sync run."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.text import null_if_placeholder
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import union_all
from rosterflow.operators.sync.extract import changed_since
from rosterflow.operators.sync.id_map import usable_mappings
from rosterflow.plans.defaults import WATERMARK, NOW, SCOPE, SYNCED_GROUPS
from rosterflow.plans.sync.config import SyncConfig, TableDirectory
from rosterflow.plans.sync.run import (
    open_sync_state,
    refill_queue,
    send_batch,
    seed_id_map,
)
from rosterflow.sources.tables import Location, read_table, scan_sources
from rosterflow.storage.state import JobState
from rosterflow.streaming.backfill import BATCHES, backfill
from rosterflow.streaming.runner import for_each_batch


def follow_change_log(
    change_log: DataFrame,
    location: Location,
    state_dir: str,
    config: SyncConfig,
    since: datetime,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> DataStreamWriter:
    """Return a stream writer that syncs change log rows later than ``since`` to the directory.

    Stream offsets replace the advancing watermark, so late-arriving rows are synced like any other. The other
    source tables, including group membership, are reloaded from ``location`` for every batch. Each run drains
    the whole queue, so limit the batch size at the source, e.g. with ``maxFilesPerTrigger``. The rows processed
    by each batch are recorded in the ``changes`` log. Batches that cannot change anything are skipped.
    """
    config = replace(config, max_processed=None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = open_sync_state(spark, state_dir, since)
        if batch_id > state.values.get("queued_batch", -1):
            commit = state.begin()
            changes = commit.log("changes", batch_df)
            if (
                not changes.size
                and not state.values["queue_depth"]
                and config.group_ids is None
            ):
                return
            sources = scan_sources(
                spark, location, change_log=changes.rows, id_map=state.read("id_map")
            )
            refill_queue(sources, commit, config, since, queued_batch=batch_id)
        if batch_id > state.values.get("sent_batch", -1):
            send_batch(state, config, clock(), sent_batch=batch_id)

    needs_sync = (col("entity_table") == "contact") & (
        col("modified_at") > timestamp_literal(since)
    )
    return for_each_batch(change_log.filter(needs_sync), state_dir, process_batch)


def _sync_stored_log(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None,
    config: SyncConfig,
    mark: datetime,
    batches: int,
) -> JobState:
    """Replay the change log in ``data_dir`` through the sync, seeded with the valid ids from its id map."""
    state = seed_id_map(
        open_sync_state(spark, state_dir, mark), read_table(spark, data_dir, "id_map")
    )
    config = replace(config, target=TableDirectory(upsert=True))
    job = partial(
        follow_change_log,
        location=data_dir,
        state_dir=state.folder,
        config=config,
        since=mark,
        clock=lambda: NOW,
    )
    return backfill(spark, data_dir, "change_log", state.folder, job, batches)


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    scope: str = SCOPE,
    mark: datetime = WATERMARK,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored change log through the sync and summarize the outcome for each contact in the log."""
    state = _sync_stored_log(
        spark, data_dir, state_dir, SyncConfig(scope), mark, batches
    )
    first_action = min_by("action", "run_no")
    outcomes_df = (
        state.history("outcomes")
        .groupBy("contact_id")
        .agg(
            when(first_action == "noop", "noop")
            .otherwise(concat(first_action, lit("d")))
            .alias("outcome"),
            count_if(col("action") == "create").alias("creates"),
            *(
                max_by(
                    when(~col("is_deleted"), null_if_placeholder(name)), "run_no"
                ).alias(name)
                for name in ("last_name", "email")
            ),
        )
    )
    change_stats_df = (
        changed_since(state.history("changes"), mark)
        .groupBy("contact_id")
        .agg(
            count_distinct("log_id").alias("changes"),
            F.max("modified_at").alias("last_change"),
        )
    )
    return outcomes_df.join(change_stats_df, "contact_id").select(
        "contact_id",
        "outcome",
        "changes",
        "last_change",
        "creates",
        "last_name",
        "email",
    )


def sync_group_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    group_ids: Sequence[int] = SYNCED_GROUPS,
    scope: str = SCOPE,
    mark: datetime = WATERMARK,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the stored change log through a sync of the given groups and compare the id map before and after.

    Each batch also reconciles group membership, so joiners and leavers are detected without a change log row.
    """
    state = _sync_stored_log(
        spark, data_dir, state_dir, SyncConfig(scope, group_ids), mark, batches
    )
    status_df = union_all(
        usable_mappings(read_table(spark, data_dir, "id_map")).selectExpr(
            "contact_id", "remote_id AS old_remote_id"
        ),
        state.read("id_map").selectExpr("contact_id", "true AS mapped"),
        state.history("outcomes").selectExpr(
            "contact_id",
            "origin = 'leaver' AS has_left",
            "action = 'update' AS was_updated",
        ),
    )
    contacts_df = (
        status_df.groupBy("contact_id")
        .agg(*(F.max(c).alias(c) for c in status_df.columns[1:]))
        .fillna(False)
    )
    outcome = (
        when(col("old_remote_id").isNull(), "created")
        .when(col("mapped"), when(col("was_updated"), "updated").otherwise("untouched"))
        .when(col("has_left"), "left")
        .otherwise("deleted")
    )
    known_contacts_df = contacts_df.filter(
        col("mapped") | col("old_remote_id").isNotNull()
    )
    return known_contacts_df.select(
        "contact_id", outcome.alias("outcome"), "old_remote_id", "mapped"
    )
