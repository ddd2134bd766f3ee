"""Sync progress metrics and reports."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rosterflow.functions.statuses import is_success
from rosterflow.operators.running import running_sum, with_running
from rosterflow.operators.sync.delivery import METHODS
from rosterflow.operators.sync.extract import (
    changed_contacts,
    changed_since,
    eligible_contacts,
    latest_changes,
)
from rosterflow.sources.schemas import RUNS

_COUNTED_ACTIONS = {"created": "create", "updated": "update", "deleted": "delete"}

# Run summary messages. The idle message is used when no rows were processed.
_IDLE_MESSAGE = "Nothing needed to be synchronized."
_SUMMARY_MESSAGE = (
    "%s contact(s) created. %s contact(s) updated. %s contact(s) deleted."
)


def _with_message(runs: DataFrame) -> DataFrame:
    summary = format_string(_SUMMARY_MESSAGE, *_COUNTED_ACTIONS)
    return runs.withColumn(
        "message", when(col("processed") == 0, _IDLE_MESSAGE).otherwise(summary)
    )


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions for a run's outcomes, keyed by metric name.

    ``taken``, ``processed`` and ``dead`` count queue rows, including no-op and superseded rows. The other metrics
    count contacts.
    """
    ok = col("ok")
    row_filters = {"taken": lit(True), "processed": ok, "dead": col("given_up")}
    return {
        **{
            name: count_if(ok & (col("action") == action))
            for name, action in _COUNTED_ACTIONS.items()
        },
        **{
            name: zeroifnull(F.sum(when(condition, col("rows_queued"))))
            for name, condition in row_filters.items()
        },
        "failed": count_if(~ok),
        "unavailable": count_if("unavailable"),
    }


def delivery_report(outcomes: DataFrame) -> DataFrame:
    """Return each contact's latest delivery state and its accepted and rejected request counts across runs."""
    ok = col("ok")
    is_sent = col("action") != "noop"
    state = (
        when(ok, "done")
        .when(col("given_up"), "dead")
        .otherwise("queued")
        .alias("state")
    )
    contacts = outcomes.groupBy("contact_id").agg(
        max_by(struct("action", state, "run_no", "rows_queued"), "run_no").alias(
            "last"
        ),
        count_if(is_sent & ok).alias("accepted"),
        count_if(~ok & ~col("unavailable")).alias("refused"),
    )
    return contacts.select("contact_id", "last.*", "accepted", "refused")


def run_summary(spark: SparkSession, metrics: Mapping[str, Any]) -> DataFrame:
    """Build a single row for the runs table with a run's metrics and summary message."""
    values = [
        lit(metrics[field.name]).cast(field.dataType).alias(field.name)
        for field in RUNS
        if field.name != "message"
    ]
    return _with_message(spark.range(0, 1, numPartitions=1).select(values))


def processed_total(runs: DataFrame) -> DataFrame:
    """Add the running total of processed rows, up to and including each run."""
    return with_running(runs, [], ["run_no"], processed_total=running_sum("processed"))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Compute each run's counts, summary message and running total using only the stored responses."""
    run_responses = responses.filter(col("run_no").isNotNull()).select(
        "response_id", "run_no", "method", "status"
    )
    action_counts = [
        count_if(is_success() & (col("method") == METHODS[action])).alias(name)
        for name, action in _COUNTED_ACTIONS.items()
    ]
    totals = count_if(is_success()).alias("processed"), count_if(~is_success()).alias(
        "failed"
    )
    return _with_message(
        processed_total(
            run_responses.distinct().groupBy("run_no").agg(*action_counts, *totals)
        )
    )


def status_report(
    queue: DataFrame,
    responses: DataFrame,
    contacts: DataFrame,
    change_log: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Return a single-row summary of delivered rows, the queue backlog and changes not yet enqueued."""
    successes = responses.filter(is_success() & col("queue_id").isNotNull())
    delivered = successes.groupBy("queue_id").agg(
        F.max("received_at").alias("delivered_at")
    )
    pending_changes = changed_contacts(
        eligible_contacts(contacts),
        latest_changes(changed_since(change_log, watermark)),
    )
    undelivered_contact_id = when(col("delivered_at").isNull(), col("contact_id"))
    progress = queue.join(delivered, "queue_id", "full").agg(
        count("contact_id").alias("queued"),
        count("delivered_at").alias("processed"),
        count(undelivered_contact_id).alias("remaining"),
        count_distinct(undelivered_contact_id).alias("remaining_contacts"),
        F.max("delivered_at").alias("last_success"),
    )
    last_run = responses.agg(F.max("run_no")).scalar().alias("last_run")
    pending_change_count = (
        pending_changes.agg(count("*")).scalar().alias("changes_waiting")
    )
    return progress.select(
        "queued",
        "processed",
        "remaining",
        "remaining_contacts",
        last_run,
        "last_success",
        pending_change_count,
    )
