"""End-to-end sync jobs over a folder of tables, intended as scheduler entry points.

Each job keeps its state in ``state_dir``. The first run initializes it from the input folder's queue, id map and
directory, whichever of them the job uses; later runs resume from the saved state.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from rosterflow.functions.contacts import phone_text
from rosterflow.functions.text import null_if_placeholder
from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import union_all
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.sync.payloads import flatten_entries
from rosterflow.plans.defaults import WATERMARK, NOW, SCOPE, SYNCED_GROUPS
from rosterflow.plans.sync.config import (
    DEFAULT_MAX_PROCESSED,
    SyncConfig,
    TableDirectory,
)
from rosterflow.plans.sync.run import (
    drain_queue,
    open_sync_state,
    refill_queue,
    sync_once,
)
from rosterflow.sources.schemas import SNAPSHOT
from rosterflow.sources.tables import read_table, scan_sources, table_path
from rosterflow.storage.scratch import run_concurrently
from rosterflow.storage.state import JobState

_INPUT_TABLES = {
    "queue": "sync_queue",
    "id_map": "id_map",
    "directory": "directory_entries",
}


def _open_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None,
    mark: datetime,
    *tables: str,
) -> JobState:
    return open_sync_state(
        spark,
        state_dir,
        mark,
        {name: table_path(data_dir, _INPUT_TABLES[name]) for name in tables},
    )


def _with_sent_values(outcomes: DataFrame) -> DataFrame:
    cleaned_columns = {
        name: null_if_placeholder(name) for name in ("first_name", "last_name", "email")
    }
    return outcomes.withColumns({**cleaned_columns, "phone_text": phone_text()})


def sync_all_contacts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    scope: str = SCOPE,
    now: datetime = NOW,
    max_processed: int | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Sync every changed person to the directory and return what was sent for each contact.

    The existing backlog is sent too. A contact whose entry no longer exists fails and stays queued.
    """
    config = SyncConfig(scope, max_processed=max_processed)
    state = _open_state(
        spark, data_dir, state_dir, mark, "queue", "id_map", "directory"
    )
    sent = _with_sent_values(
        sync_once(scan_sources(spark, data_dir), state, config, now)
    )
    return sent.select(
        "contact_id",
        "action",
        "ok",
        "rows_queued",
        "remote_id",
        "first_name",
        "last_name",
        "email",
        "phone_text",
    )


def sync_group(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    group_ids: Sequence[int] = SYNCED_GROUPS,
    scope: str = SCOPE,
    now: datetime = NOW,
    max_processed: int | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Sync the members of the given groups to the directory, remove non-members, and return what was sent.

    ``origin`` indicates whether a contact was sent as a member, as a leaver or from the backlog of earlier runs.
    """
    config = SyncConfig(scope, group_ids, max_processed)
    state = _open_state(
        spark, data_dir, state_dir, mark, "queue", "id_map", "directory"
    )
    sent = _with_sent_values(
        sync_once(scan_sources(spark, data_dir), state, config, now)
    )
    return sent.select(
        "contact_id",
        "origin",
        "action",
        "ok",
        "rows_queued",
        "remote_id",
        "last_name",
        "email",
    )


def sync_first_load(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    scope: str = SCOPE,
    now: datetime = NOW,
) -> DataFrame:
    """Load every non-deleted person in the change log into an empty directory and return the directory."""
    config = SyncConfig(scope, max_processed=None)
    state = open_sync_state(spark, state_dir)
    sync_once(
        scan_sources(spark, data_dir, id_map=state.read("id_map")), state, config, now
    )
    return flatten_entries(state.read("directory")).select(
        substr("profile_url", lit(len(config.profile_url) + 1))
        .cast("bigint")
        .alias("contact_id"),
        "remote_id",
        col("given_name").alias("first_name"),
        col("family_name").alias("last_name"),
        col("org_name").alias("organization"),
        col("org_title").alias("job_title"),
        "email",
        "email_label",
        "phone_text",
        "phone_label",
    )


def sync_full_reconcile(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    scope: str = SCOPE,
    now: datetime = NOW,
    max_deletes: int | None = None,
) -> DataFrame:
    """Reconcile the directory against all contacts and return each action sent with its reason.

    This catches drift that the change log misses: hard deletes, contact type changes, unlogged edits and lost entries.
    An entry that was created but never recorded is added to the id map. Other unmapped entries are left unchanged,
    since they may have been created manually. Contacts already in the queue are sent with their current values.
    """
    config = SyncConfig(scope, max_processed=None, max_deletes=max_deletes)
    state = _open_state(
        spark, data_dir, state_dir, WATERMARK, "queue", "id_map", "directory"
    )
    sent = sync_once(scan_sources(spark, data_dir), state, config, now, repair=True)
    return sent.select("contact_id", "reason", "action", "remote_id")


def sync_bounded_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    scope: str = SCOPE,
    now: datetime = NOW,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Compare two batch limits, the default and half the queue depth, by running the sync once with each.

    Both runs start from the same state, each in a subfolder named after its setting. Backpressure allows a refill
    only while fewer than three batches are pending.
    """
    sources = scan_sources(spark, data_dir)

    def run_with_limit(setting: str, max_processed: int) -> DataFrame:
        state = _open_state(
            spark,
            data_dir,
            state_dir and f"{state_dir}/{setting}",
            mark,
            "queue",
            "id_map",
        )
        sync_once(
            sources,
            state,
            SyncConfig(scope, None, max_processed, target=TableDirectory(upsert=True)),
            now,
        )
        return (
            state.history("runs")
            .filter(col("run_at") == timestamp_literal(now))
            .withColumn("setting", lit(setting))
        )

    half_depth = math.ceil(read_table(spark, data_dir, "sync_queue").count() / 2)
    runs = union_all(
        *run_concurrently(
            spark,
            partial(run_with_limit, "default", DEFAULT_MAX_PROCESSED),
            partial(run_with_limit, "half", half_depth),
        )
    )
    return runs.select(
        "setting",
        "max_processed",
        "refilled",
        "mark",
        "created",
        "updated",
        "deleted",
        "processed",
        "remaining",
    )


def sync_drain_backlog(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batches: int = 5,
    scope: str = SCOPE,
    now: datetime = NOW,
) -> DataFrame:
    """Drain the queue in the given number of equal-sized batches and return a summary of each run.

    Remote ids created or deleted by one run are propagated to the rows of later runs. If interrupted, the job
    resumes after the last completed run with the same batch size.
    """
    require_positive(batches=batches)
    state = _open_state(spark, data_dir, state_dir, WATERMARK, "queue")
    backlog_size = state.values["processed_total"] + state.values["queue_depth"]
    drain_queue(
        state,
        SyncConfig(
            scope,
            None,
            math.ceil(backlog_size / batches),
            target=TableDirectory(upsert=True),
        ),
        now,
    )
    return state.history("runs").select(
        "run_no",
        "created",
        "updated",
        "deleted",
        "processed",
        "processed_total",
        "remaining",
    )


def extract_changed_contacts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Enqueue and return a snapshot of every person changed since the watermark, and advance the watermark."""
    state = _open_state(spark, data_dir, state_dir, mark, "id_map")
    return refill_queue(
        scan_sources(spark, data_dir), state.begin(), SyncConfig(SCOPE)
    ).select(SNAPSHOT.names)


def extract_group_changes(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    group_ids: Sequence[int] = SYNCED_GROUPS,
    mark: datetime = WATERMARK,
) -> DataFrame:
    """Enqueue the members to reconcile and a tombstone for each leaver, and return them with their reasons.

    Joining or leaving a group is not recorded in the change log, so membership is also compared with the id map.
    """
    state = _open_state(spark, data_dir, state_dir, mark, "id_map")
    queued = refill_queue(
        scan_sources(spark, data_dir), state.begin(), SyncConfig(SCOPE, group_ids)
    )
    return queued.select("contact_id", "reason", *SNAPSHOT.names[1:])
