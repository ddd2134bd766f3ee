"""Track each contact's state in the directory from a stream of queue rows.

State is stored in a table rather than in per-key streaming state, because a stateful function would have to
collect and sort all rows for a hot contact key in a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.operators.changes import as_upserts, union_all
from rosterflow.operators.sync.id_map import usable_mappings
from rosterflow.operators.sync.lifecycle import lifecycle_actions
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize, scratch_folder
from rosterflow.storage.state import Commit, JobState, touched_buckets
from rosterflow.streaming.backfill import BATCHES, backfill_in_order
from rosterflow.streaming.runner import commit_each_batch

_COLUMNS = ["queue_id", "contact_id", "is_deleted"]
_COUNT_COLUMN_ACTIONS = {
    "creates": "create",
    "updates": "update",
    "deletes": "delete",
    "noops": "noop",
}


def follow_queue(
    queue: DataFrame, id_map: DataFrame, state_dir: str
) -> DataStreamWriter:
    """Return a writer that logs each row's action to ``actions`` and upserts per-contact counts into ``contacts``.

    Batches must arrive in ascending ``queue_id`` ranges; order within a batch does not matter. Rows at or below
    the high-water mark of earlier batches are skipped as duplicates.
    """

    def process_batch(batch: DataFrame, state: JobState, commit: Commit) -> dict:
        last_id = state.values.get("last_queue_id")
        new_df = batch if last_id is None else batch.filter(col("queue_id") > last_id)
        aggs = {
            "lowest": F.min("contact_id"),
            "highest": F.max("contact_id"),
            "buckets": touched_buckets("contact_id"),
        }
        _, deduped_df, _, metrics = materialize(new_df.distinct(), "queue-rows", **aggs)
        contact_ids = deduped_df.select("contact_id").distinct()
        in_range = col("contact_id").between(metrics["lowest"], metrics["highest"])
        mapped_ids = (
            usable_mappings(id_map)
            .filter(in_range)
            .select("contact_id")
            .join(contact_ids, "contact_id", "left_semi")
        )
        existing_dfs = []
        if state.has("contacts"):
            stored_contacts = state.read("contacts", metrics["buckets"]).join(
                contact_ids, "contact_id", "left_semi"
            )
            existing_dfs = [materialize(stored_contacts, "known-contacts").rows]
            still_mapped_ids = existing_dfs[0].filter("mapped").select("contact_id")
            mapped_ids = mapped_ids.join(
                existing_dfs[0], "contact_id", "left_anti"
            ).union(still_mapped_ids)
        actions = commit.log(
            "actions",
            lifecycle_actions(deduped_df, mapped_ids),
            last_id=F.max("queue_id"),
        )
        commit.cluster("contacts", "contact_id")
        commit.merge(
            "contacts",
            as_upserts(
                _sum_counts_by_contact(
                    union_all(_actions_to_counts(actions.rows), *existing_dfs)
                )
            ),
            ["contact_id"],
        )
        return {"last_queue_id": actions.metrics["last_id"]} if actions.size else {}

    return commit_each_batch(queue.select(_COLUMNS), state_dir, process_batch)


def _actions_to_counts(actions: DataFrame) -> DataFrame:
    """Convert each action to a row of 0/1 counts for aggregation."""
    return actions.select(
        "contact_id",
        *(
            (col("action") == action).cast("bigint").alias(column)
            for column, action in _COUNT_COLUMN_ACTIONS.items()
        ),
        col("queue_id").alias("last_queue_id"),
        col("action").alias("last_action"),
        col("mapped_after").alias("mapped"),
    )


def _sum_counts_by_contact(counts: DataFrame) -> DataFrame:
    """Sum the action counts and keep the latest state for each contact."""
    return counts.groupBy("contact_id").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMN_ACTIONS),
        F.max("last_queue_id").alias("last_queue_id"),
        *(
            max_by(column, "last_queue_id").alias(column)
            for column in ("last_action", "mapped")
        ),
    )


def contact_lifecycle_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored queue and return each contact's action counts and final state."""
    state_dir = state_dir or scratch_folder(spark, "lifecycle")
    job = partial(
        follow_queue, id_map=read_table(spark, data_dir, "id_map"), state_dir=state_dir
    )
    queue = read_table(spark, data_dir, "sync_queue").select(_COLUMNS)
    return backfill_in_order(queue, "queue_id", state_dir, job, batches).read(
        "contacts"
    )
