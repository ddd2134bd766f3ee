"""A single sync run: refill the queue, send a batch and commit the results.

The state folder holds the tables ``queue``, ``id_map``, ``directory`` and ``dead_letters``, and the logs
``outcomes``, ``runs``, ``answers`` and ``changes``. The refill and send steps each end in a single commit, so an
interrupted run can safely be restarted. The checkpointed progress values are:

* ``mark``: the watermark, i.e. the change log timestamp up to which changes have been enqueued;
* ``queue_depth`` and ``last_queue_id``: stored to avoid scanning the queue on every run;
* ``backlog_end``: the last queue id before the current run's refill, and ``refilled``: whether a refill happened;
* ``one_row_per_contact``: whether the queue comes from a single refill and therefore needs no deduplication;
* ``unavailable``: the number of requests in the last run that failed because of an outage;
* ``run_no``, ``processed_total`` and ``finished_at``, the run timestamp of the last completed run.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.types import StructType

from rosterflow.functions.times import timestamp_literal
from rosterflow.operators.changes import (
    apply_changes,
    as_upserts,
    as_deletes,
    union_all,
)
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.answers import MAX_ATTEMPTS
from rosterflow.operators.sync.delivery import RESPONSE_SCHEMA
from rosterflow.operators.sync.directory import directory_changes
from rosterflow.operators.sync.extract import (
    INITIAL_WATERMARK,
    group_contacts,
    incremental_extract,
)
from rosterflow.operators.sync.id_map import id_map_changes, usable_mappings
from rosterflow.operators.sync.queue import (
    to_queue_rows,
    propagate_remote_ids,
    classify_actions,
    contact_id_range,
    enqueue,
    failed_rows,
    classify_dead_letters,
    latest_per_contact,
    next_batch,
    queue_depth,
    can_refill,
)
from rosterflow.operators.sync.reconcile import build_repair_snapshots, sound_mappings
from rosterflow.operators.sync.reports import outcome_counts, run_summary
from rosterflow.plans.sync.config import SyncConfig, TableDirectory
from rosterflow.sources.schemas import (
    CHANGE_LOG,
    DEAD_LETTERS,
    DIRECTORY_ENTRIES,
    ID_MAP,
    OUTCOMES,
    RUNS,
    STORED_QUEUE,
)
from rosterflow.sources.tables import Sources
from rosterflow.storage.scratch import (
    MaterializedTable,
    run_concurrently,
    materialize,
    read_parts,
)
from rosterflow.storage.state import Commit, JobState

STATE_TABLES = {
    "queue": STORED_QUEUE,
    "id_map": ID_MAP,
    "directory": DIRECTORY_ENTRIES,
    "dead_letters": DEAD_LETTERS,
}
# A run that changes less than this fraction of a table writes only a delta, which keeps small runs cheap.
REWRITE_THRESHOLD = 0.5
# The queue has a lower rewrite threshold because every run reads it several times.
QUEUE_REWRITE_THRESHOLD = 0.1


class TooManyDeletes(RuntimeError):
    """Raised when a refill would delete more entries than ``max_deletes`` allows. Nothing is enqueued."""


class DirectoryUnavailable(RuntimeError):
    """Raised when server errors or timeouts stop a drain. The last run is committed; undelivered rows stay queued."""


def open_sync_state(
    spark: SparkSession,
    folder: str | None = None,
    mark: datetime = INITIAL_WATERMARK,
    adopt: Mapping[str, str] | None = None,
) -> JobState:
    """Open the sync state in a folder, initializing it if necessary.

    A new state starts at the watermark ``mark`` with empty tables, except those that ``adopt`` maps to the path of
    an existing Parquet table. Adopted tables are read in place, so they must not be modified externally afterwards.
    """
    state = JobState(spark, folder)
    if state.version:
        return state
    paths = {name: [path] for name, path in (adopt or {}).items()}
    if unknown := paths.keys() - STATE_TABLES.keys():
        raise ValueError(f"the sync keeps no table called {sorted(unknown)}")
    commit = state.begin()
    (depth, last_id), *_ = run_concurrently(
        spark,
        lambda: (
            queue_depth(read_parts(spark, STORED_QUEUE, *paths["queue"]))
            if "queue" in paths
            else (0, 0)
        ),
        *(
            partial(commit.adopt, name, schema, *paths.get(name, []))
            for name, schema in STATE_TABLES.items()
        ),
    )
    commit.open_log("answers", StructType(list(RESPONSE_SCHEMA)).add("run_no", "long"))
    commit.open_log("changes", CHANGE_LOG)
    commit.open_log("outcomes", OUTCOMES)
    commit.open_log("runs", RUNS)
    commit.finish(
        mark=mark.isoformat(),
        queue_depth=depth,
        last_queue_id=last_id,
        backlog_end=last_id,
        refilled=False,
        one_row_per_contact=False,
        run_no=0,
        processed_total=0,
    )
    return state


def seed_id_map(state: JobState, id_map: DataFrame) -> JobState:
    """Seed the state with the usable mappings in ``id_map``, only if it is newly initialized and has none."""
    if state.version == 1 and not state.rough_size("id_map"):
        commit = state.begin()
        commit.replace("id_map", usable_mappings(id_map))
        commit.finish()
    return state


def get_watermark(state: JobState) -> datetime:
    """Return the change log timestamp up to which changes have been enqueued."""
    return datetime.fromisoformat(state.values["mark"])


def sync_once(
    sources: Sources,
    state: JobState,
    config: SyncConfig,
    now: datetime,
    repair: bool = False,
) -> DataFrame:
    """Run the sync for the run timestamp ``now`` and return one outcome per contact sent.

    Runs are idempotent on ``now``. Passing the timestamp of an interrupted run resumes it. Passing that of a
    completed run, or any earlier timestamp, changes nothing and returns the outcomes stored for that timestamp.
    With ``repair``, the queue is filled by :func:`queue_repairs` instead of from the change log.
    """
    run_at = timestamp_literal(now)
    if "finished_at" in state.values and now <= datetime.fromisoformat(
        state.values["finished_at"]
    ):
        return state.history("outcomes").filter(col("run_at") == run_at)
    if repair and state.values.get("repaired_at") != now.isoformat():
        queue_repairs(sources, state.begin(), config, repaired_at=now.isoformat())
    if not state.values["refilled"] and can_refill(
        state.values["queue_depth"], config.max_processed
    ):
        refill_queue(sources, state.begin(), config)
    return send_batch(state, config, now, finished_at=now.isoformat())


def drain_queue(state: JobState, config: SyncConfig, now: datetime) -> None:
    """Send batches without refilling until every row is delivered or dead-lettered.

    Raises :class:`DirectoryUnavailable` after a run that hit an outage. A later drain resumes from that point.
    """
    if config.max_processed == 0 and state.values["queue_depth"]:
        raise ValueError("batches of no rows cannot drain a queue")
    while state.values["queue_depth"]:
        send_batch(state, config, now)
        if unavailable_count := state.values["unavailable"]:
            raise DirectoryUnavailable(
                f"{unavailable_count} requests met an outage; {state.values['queue_depth']} rows wait"
            )


def requeue(state: JobState, max_refusals: int = MAX_ATTEMPTS) -> DataFrame:
    """Move dead letters to the end of the queue, assigning new ids and resetting their attempt counts.

    Dead letters superseded by a later row are dropped, and those rejected ``max_refusals`` times stay dead-lettered.
    Returns all original pending and dead-letter rows, each with its ``state`` and new queue position (``place_no``).
    """
    queue = state.read("queue")
    last_id = state.values["last_queue_id"]
    dead_letters = classify_dead_letters(
        state.read("dead_letters"), queue, state.history("outcomes"), max_refusals
    )
    rows = union_all(queue.withColumn("state", lit("waiting")), dead_letters)
    classified = materialize(
        rows.withColumn("is_revived", col("state") == "requeued"), "dead-letters"
    ).rows
    is_queued = col("state").isin("waiting", "requeued")
    numbered = with_running(
        classified.filter(is_queued),
        [],
        ["is_revived", "queue_id"],
        place_no=running_row_number(),
    )
    numbered = materialize(numbered, "new-queue").rows

    commit = state.begin()
    requeued = to_queue_rows(numbered.filter("is_revived"), col("place_no") + last_id)
    appended, _ = run_concurrently(
        state.spark,
        partial(commit.append, "queue", requeued, last_id=F.max("queue_id")),
        partial(
            commit.replace,
            "dead_letters",
            classified.filter(col("state") == "held").select(DEAD_LETTERS.names),
        ),
    )
    last_id = appended.metrics["last_id"] if appended.size else last_id
    depth = state.values["queue_depth"] + appended.size
    commit.finish(
        queue_depth=depth,
        last_queue_id=last_id,
        backlog_end=last_id,
        one_row_per_contact=False,
    )
    return union_all(numbered, classified.filter(~is_queued)).drop("is_revived")


def refill_queue(
    sources: Sources,
    commit: Commit,
    config: SyncConfig,
    since: datetime | None = None,
    **progress: Any,
) -> DataFrame:
    """Enqueue changes since the stored watermark, advance the watermark, and return the new queue rows.

    Remote ids come from the state's id map. Finishes the commit, including any additional ``progress`` values.
    """
    state = commit.state
    sources = sources._replace(id_map=state.read("id_map"))
    watermark = get_watermark(state)
    extract = incremental_extract(
        sources, since or watermark, config.group_ids, config.lookback
    )
    progress["mark"] = max(watermark, extract.next_mark).isoformat()
    return _queue_changes(commit, config, extract.changes, extract.id_range, **progress)


def queue_repairs(
    sources: Sources, commit: Commit, config: SyncConfig, **progress: Any
) -> DataFrame:
    """Like :func:`refill_queue`, but enqueue every difference from the directory table, including unlogged changes.

    Mappings that point to a missing entry or to another contact's entry are dropped, and entries whose creation was
    never recorded are added to the id map. Pending rows stay queued, with their remote ids corrected.
    """
    if not isinstance(config.target, TableDirectory):
        raise ValueError(
            "a repair trusts the directory table, which may lack entries that a remote directory has"
        )
    if config.group_ids is not None:
        sources = sources._replace(
            contacts=group_contacts(
                sources.contacts, sources.group_members, config.group_ids
            )
        )
    directory = commit.state.read("directory")
    queue = commit.state.read("queue")
    valid_mappings = sound_mappings(
        commit.state.read("id_map"), directory, sources.contacts, config.profile_url
    )
    id_map = materialize(valid_mappings, "sound-mappings").rows
    remapped = lookup(
        queue.drop("remote_id"),
        id_map.select("contact_id", "remote_id"),
        ["contact_id"],
    )
    id_range, *_ = run_concurrently(
        commit.state.spark,
        partial(contact_id_range, sources.contacts, id_map, queue),
        partial(commit.replace, "id_map", id_map.select(ID_MAP.names)),
        partial(commit.replace, "queue", remapped.select(queue.columns)),
    )
    changes = build_repair_snapshots(
        sources._replace(id_map=id_map), directory, queue, config.profile_url
    )
    return _queue_changes(commit, config, changes, id_range, **progress)


def _queue_changes(
    commit: Commit,
    config: SyncConfig,
    changes: DataFrame,
    id_range: tuple[int, int],
    **progress: Any,
) -> DataFrame:
    """Append one row per contact to the queue and finish the commit."""
    depth = commit.state.values["queue_depth"]
    last_queue_id = commit.state.values["last_queue_id"]
    queued = commit.append(
        "queue",
        enqueue(changes, last_queue_id, id_range),
        last_id=F.max("queue_id"),
        deletes=count_if(col("is_deleted") & col("remote_id").isNotNull()),
    )
    if (
        config.max_deletes is not None
        and queued.metrics["deletes"] > config.max_deletes
    ):
        raise TooManyDeletes(
            f"{queued.metrics['deletes']} deletes are due, but max_deletes is {config.max_deletes}"
        )
    commit.finish(
        queue_depth=depth + queued.size,
        last_queue_id=queued.metrics["last_id"] if queued.size else last_queue_id,
        refilled=True,
        one_row_per_contact=depth == 0,
        **progress,
    )
    return queued.rows


def send_batch(
    state: JobState, config: SyncConfig, now: datetime, **progress: Any
) -> DataFrame:
    """Send the next batch from the queue, commit the results, and return one outcome per contact sent."""
    checkpoint = state.values
    batch, remaining = next_batch(
        state.read("queue"), checkpoint["queue_depth"], config.max_processed
    )
    sent = config.target.send(_plan_actions(batch, checkpoint), state, config)
    run_no = lit(checkpoint["run_no"] + 1).cast("bigint")
    retries_exhausted = (
        ~col("ok")
        & ~col("unavailable")
        & (zeroifnull("refusals") + 1 >= config.max_attempts)
    )

    commit = state.begin()
    annotated = sent.withColumns(
        {
            "given_up": retries_exhausted,
            "run_no": run_no,
            "run_at": timestamp_literal(now),
        }
    )
    outcomes = commit.log("outcomes", annotated, **outcome_counts())
    run_stats = {
        **outcomes.metrics,
        "run_no": checkpoint["run_no"] + 1,
        "run_at": now,
        "max_processed": config.max_processed,
        "refilled": checkpoint["refilled"],
        "mark": get_watermark(state),
        "processed_total": checkpoint["processed_total"]
        + outcomes.metrics["processed"],
        "remaining": checkpoint["queue_depth"]
        - outcomes.metrics["processed"]
        - outcomes.metrics["dead"],
        "result": "failed" if outcomes.metrics["unavailable"] else "ok",
    }
    changed_count = run_stats["created"] + run_stats["updated"] + run_stats["deleted"]

    def write_changes(table_name: str, key: str, changes: DataFrame) -> None:
        if changed_count >= REWRITE_THRESHOLD * state.rough_size(table_name):
            commit.replace(
                table_name, apply_changes(state.read(table_name), changes, [key])
            )
        else:
            commit.merge(table_name, changes, [key])

    writes = [
        lambda: commit.log("runs", run_summary(state.spark, run_stats)),
        lambda: _update_queue(commit, batch, remaining, outcomes),
    ]
    if changed_count:
        writes += [
            lambda: write_changes(
                "id_map",
                "contact_id",
                id_map_changes(state.read("id_map"), outcomes.rows, now),
            ),
            lambda: write_changes(
                "directory",
                "remote_id",
                directory_changes(outcomes.rows, config.profile_url),
            ),
        ]
    run_concurrently(state.spark, *writes)
    commit.finish(
        queue_depth=run_stats["remaining"],
        backlog_end=checkpoint["last_queue_id"],
        refilled=False,
        run_no=run_stats["run_no"],
        processed_total=run_stats["processed_total"],
        unavailable=run_stats["unavailable"],
        **progress,
    )
    return outcomes.rows


def _plan_actions(batch: DataFrame, progress: Mapping[str, Any]) -> DataFrame:
    """Return the latest row for each contact in the batch, with its action and ``origin``."""
    if progress["one_row_per_contact"]:
        latest = batch.withColumn("rows_queued", lit(1).cast("bigint"))
    else:
        latest = latest_per_contact(batch)
    origin = (
        when(col("queue_id") <= progress["backlog_end"], "backlog")
        .when(col("reason") == "leaver", "leaver")
        .otherwise("member")
    )
    return classify_actions(latest).withColumn("origin", origin)


def _update_queue(
    commit: Commit, batch: DataFrame, remaining: DataFrame, outcomes: MaterializedTable
) -> None:
    """Write the dead letters and keep only retryable and unprocessed rows in the queue."""
    counts = outcomes.metrics
    depth = commit.state.values["queue_depth"]
    if counts["dead"]:
        commit.append(
            "dead_letters", failed_rows(batch, outcomes.rows.filter("given_up"))
        )
    if counts["processed"] + counts["dead"] == depth:
        commit.adopt("queue", STORED_QUEUE)
        return

    failures = outcomes.rows.filter("NOT ok AND NOT given_up")
    retries = (
        failed_rows(batch, failures).select(batch.columns)
        if counts["failed"]
        else batch.limit(0)
    )
    remapped = outcomes.rows.filter(col("ok") & col("action").isin("create", "delete"))
    new_ids = remapped.withColumn(
        "new_id", when(col("action") == "create", col("entry_id"))
    )
    pending = propagate_remote_ids(remaining, new_ids)
    if counts["taken"] >= QUEUE_REWRITE_THRESHOLD * depth:
        commit.replace("queue", union_all(retries, pending.drop("id_change")))
    else:
        updated = union_all(
            retries, pending.filter(col("id_change") != "kept").drop("id_change")
        )
        finished = batch.select("queue_id").join(retries, "queue_id", "left_anti")
        commit.merge(
            "queue", union_all(as_upserts(updated), as_deletes(finished)), ["queue_id"]
        )
