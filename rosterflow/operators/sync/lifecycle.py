"""Derive each contact's lifecycle, assuming its queue rows are sent sequentially and all succeed.

Regardless of prior state, an active row leaves a contact mapped and a deleted row leaves it unmapped. Each row's
action therefore depends only on the previous row, and the id map acts as an initial row that sorts first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rosterflow.functions.contacts import sync_action
from rosterflow.operators.changes import union_all
from rosterflow.operators.running import (
    OrderedGroups,
    preceding_max,
    running_row_number,
    running_sum,
)

_ORDER = ["is_queued", "queue_id"]


def _replay_queue(
    queue: DataFrame, mapped: DataFrame
) -> tuple[DataFrame, OrderedGroups]:
    events = queue.selectExpr(
        "contact_id", "true AS is_queued", "queue_id", "NOT is_deleted AS mapped_after"
    )
    initial_states = mapped.selectExpr(
        "contact_id", "false AS is_queued", "true AS mapped_after"
    )
    by_contact = OrderedGroups(events, ["contact_id"], _ORDER)
    steps = by_contact.with_running(
        union_all(events, initial_states),
        before=preceding_max(struct(*_ORDER, "mapped_after")),
    )
    action = sync_action(~col("mapped_after"), col("before.mapped_after"))
    return steps.filter("is_queued").withColumn("action", action), by_contact


def lifecycle_actions(queue: DataFrame, mapped: DataFrame) -> DataFrame:
    """Return each queue row's ``action`` and ``mapped_after``, given the initially mapped contacts."""
    steps, _ = _replay_queue(queue, mapped)
    return steps.select("queue_id", "contact_id", "action", "mapped_after")


def track_lifecycle(queue: DataFrame, mapped: DataFrame) -> DataFrame:
    """Return the :func:`lifecycle_actions` columns plus per-contact running ``step_no`` and ``creates_so_far``."""
    steps, by_contact = _replay_queue(queue, mapped)
    cumulative_creates = running_sum((col("action") == "create").cast("int"))
    steps_with_counts = by_contact.with_running(
        steps, step_no=running_row_number(), creates_so_far=cumulative_creates
    )
    return steps_with_counts.select(
        "queue_id", "contact_id", "step_no", "action", "creates_so_far", "mapped_after"
    )
