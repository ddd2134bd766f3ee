"""FIFO queue of snapshots pending delivery, ordered by ``queue_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when, zeroifnull

from rosterflow.functions.contacts import sync_action
from rosterflow.functions.text import null_if_placeholder
from rosterflow.operators.changes import union_all
from rosterflow.operators.running import nth_smallest, running_row_number, with_running
from rosterflow.operators.skew import lookup
from rosterflow.sources.schemas import STORED_QUEUE
from rosterflow.storage.scratch import materialize

# The queue is refilled only while it holds fewer batches than this.
LOW_WATER_BATCHES = 3
# Queue offsets are derived directly from contact ids when the id range is smaller than this.
MAX_ID_SPAN = 2**40


def queue_depth(queue: DataFrame) -> tuple[int, int]:
    """Return the row count (not distinct contacts) and the maximum queue id. Both are 0 for an empty queue."""
    depth, last_id = queue.agg(count("*"), F.max("queue_id")).first()
    return depth, last_id or 0


def can_refill(depth: int, batch_size: int | None) -> bool:
    """Return whether backpressure allows more rows at this queue depth. Always true without a batch limit."""
    return batch_size is None or depth < LOW_WATER_BATCHES * batch_size


def contact_id_range(*tables: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum contact id across all tables."""
    ids = union_all(*(table.select("contact_id") for table in tables))
    min_id, max_id = ids.agg(F.min("contact_id"), F.max("contact_id")).first()
    return min_id or 0, max_id or 0


def enqueue(
    changes: DataFrame, last_queue_id: int, id_range: tuple[int, int]
) -> DataFrame:
    """Convert snapshots (one per contact) to queue rows with ids after ``last_queue_id``, in contact id order.

    Queue ids must increase but may have gaps, so deriving them from contact ids avoids a sort.
    Falls back to row numbers when the id range is too wide, as with hashed ids.
    """
    min_id, max_id = id_range
    if max_id - min_id < MAX_ID_SPAN:
        with_offset = changes.withColumn("place", col("contact_id") - min_id + 1)
    else:
        with_offset = with_running(
            materialize(changes, "snapshots").rows,
            [],
            ["contact_id"],
            place=running_row_number(),
        )
    return to_queue_rows(with_offset, col("place") + last_queue_id)


def to_queue_rows(snapshots: DataFrame, queue_id: Column) -> DataFrame:
    """Convert snapshots to the queue schema, with retry counters initialized to zero."""
    retry_counters = dict.fromkeys(("attempts", "refusals"), lit(0).cast("bigint"))
    return snapshots.withColumns({"queue_id": queue_id, **retry_counters}).select(
        STORED_QUEUE.names
    )


def next_batch(
    queue: DataFrame, depth: int, batch_size: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split a queue of ``depth`` rows into its first ``batch_size`` rows (all if None) and the remainder.

    Filtering on the batch's last queue id avoids moving the rows through a single task.
    """
    if batch_size is None or batch_size >= depth:
        return queue, queue.limit(0)
    if batch_size == 0:
        return queue.limit(0), queue
    in_batch = col("queue_id") <= nth_smallest(queue, "queue_id", batch_size)
    return queue.filter(in_batch), queue.filter(~in_batch)


def latest_per_contact(batch: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per contact, recording the original row count in ``rows_queued``.

    The latest snapshot supersedes earlier ones. Sending them all would create duplicates of a new contact.
    """
    latest_row = max_by(struct(*batch.drop("contact_id").columns), "queue_id").alias(
        "last"
    )
    contacts = batch.groupBy("contact_id").agg(
        latest_row, count("*").alias("rows_queued")
    )
    return contacts.select("contact_id", "last.*", "rows_queued")


def classify_actions(batch: DataFrame) -> DataFrame:
    """Add each row's sync ``action`` and replace placeholder remote ids with null."""
    remote_id = null_if_placeholder("remote_id")
    return batch.withColumns(
        {
            "remote_id": remote_id,
            "action": sync_action("is_deleted", remote_id.isNotNull()),
        }
    )


def acknowledge(queue: DataFrame, delivered: DataFrame) -> DataFrame:
    """Remove delivered rows from the queue, matching on ``queue_id``."""
    return queue.join(delivered.select("queue_id").distinct(), "queue_id", "left_anti")


def failed_rows(batch: DataFrame, failures: DataFrame) -> DataFrame:
    """Return all rows for contacts whose delivery failed, with updated counters, ``last_status`` and ``last_error``."""
    responses = failures.selectExpr(
        "contact_id", "unavailable", "status AS last_status", "error AS last_error"
    )
    retry_counters = {
        "attempts": zeroifnull("attempts") + 1,
        "refusals": zeroifnull("refusals") + when(col("unavailable"), 0).otherwise(1),
    }
    rows = lookup(batch, responses, ["contact_id"], "inner").withColumns(retry_counters)
    return rows.select(*batch.columns, "last_status", "last_error")


def classify_dead_letters(
    dead_letters: DataFrame, queue: DataFrame, sent: DataFrame, max_rejections: int
) -> DataFrame:
    """Add a ``state`` column classifying each dead letter as "superseded", "held" or "requeued".

    A dead letter is superseded by any later row for the same contact, whether queued, dead-lettered or already sent.
    """
    all_ids = union_all(
        *(df.select("contact_id", "queue_id") for df in (dead_letters, queue, sent))
    )
    latest_ids = all_ids.groupBy("contact_id").agg(F.max("queue_id").alias("newest_id"))
    state = (
        when(col("queue_id") < col("newest_id"), "superseded")
        .when(col("refusals") >= max_rejections, "held")
        .otherwise("requeued")
    )
    return lookup(dead_letters, latest_ids, ["contact_id"]).select(
        *dead_letters.columns, state.alias("state")
    )


def propagate_remote_ids(queue: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Apply remote id changes from creates and deletes to the pending rows of the same contacts.

    ``new_ids`` has one ``(contact_id, new_id)`` row per contact, with a null ``new_id`` after a delete. ``id_change``
    records whether each row's remote id was "filled", "cleared" or "kept".
    """
    id_change = (
        when(col("new_id").isNull(), "cleared").otherwise("filled").alias("id_change")
    )
    joined = lookup(
        queue, new_ids.select("contact_id", "new_id", id_change), ["contact_id"]
    )
    remote_id = when(col("id_change").isNull(), col("remote_id")).otherwise(
        col("new_id")
    )
    return (
        joined.withColumn("remote_id", remote_id)
        .select(*queue.columns, "id_change")
        .fillna("kept", "id_change")
    )
