"""Streaming monitors for the change log and the directory's HTTP responses.

Keeping counts exact despite late and duplicate data requires every row seen so far. These are stored in the Parquet
table ``seen`` rather than in executor memory. It is clustered by hour, so a batch reads only the affected hours.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.statuses import is_rejected, is_success, is_unavailable
from rosterflow.functions.times import utc_hour
from rosterflow.operators.changes import as_upserts, union_all
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import scratch_folder
from rosterflow.storage.state import Commit, JobState, touched_buckets
from rosterflow.streaming.backfill import BATCHES, backfill
from rosterflow.streaming.runner import commit_each_batch

_HOURLY_KEY_COLUMNS = ["hour_start", "entity_table"]


def _append_to_seen(
    batch: DataFrame, commit: Commit
) -> tuple[DataFrame, DataFrame | None]:
    """Append the batch to ``seen`` and return the stored batch and the previous rows in its hour buckets.

    The second value is ``None`` if the batch is empty or ``seen`` has not been committed yet.
    """
    commit.cluster("seen", "hour_start")
    appended = commit.append("seen", batch, buckets=touched_buckets("hour_start"))
    may_overlap = appended.size and commit.state.has("seen")
    return appended.rows, (
        commit.state.read("seen", appended.metrics["buckets"]) if may_overlap else None
    )


def monitor_change_rate(change_log: DataFrame, state_dir: str) -> DataStreamWriter:
    """Return a writer that upserts change and distinct entity counts per hour and table into ``hours``."""

    def process_batch(batch: DataFrame, _: JobState, commit: Commit) -> None:
        df, previous_df = _append_to_seen(batch, commit)
        if previous_df is not None:
            df = union_all(
                df,
                lookup(
                    previous_df,
                    df.select(_HOURLY_KEY_COLUMNS).distinct(),
                    _HOURLY_KEY_COLUMNS,
                    "left_semi",
                ),
            )
        entity_counts = df.distinct().groupBy(*_HOURLY_KEY_COLUMNS, "entity_id").count()
        counts = entity_counts.groupBy(_HOURLY_KEY_COLUMNS).agg(
            F.sum("count").alias("changes"), count("*").alias("entities")
        )
        commit.merge("hours", as_upserts(counts), _HOURLY_KEY_COLUMNS)

    timestamped_df = change_log.filter(col("modified_at").isNotNull()).withColumn(
        "hour_start", utc_hour("modified_at")
    )
    return commit_each_batch(
        timestamped_df.select(*_HOURLY_KEY_COLUMNS, "entity_id", "log_id"),
        state_dir,
        process_batch,
    )


def change_rate_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored change log and return change and distinct entity counts per hour and table."""
    state_dir = state_dir or scratch_folder(spark, "change-rate")
    job = partial(monitor_change_rate, state_dir=state_dir)
    return backfill(spark, data_dir, "change_log", state_dir, job, batches).read(
        "hours"
    )


def monitor_delivery_health(responses: DataFrame, state_dir: str) -> DataStreamWriter:
    """Return a writer that upserts response counts by outcome over three-hour sliding windows into ``windows``.

    Windows slide by one hour. A window is an ``outage`` if most of its requests got a server error or no response.
    """
    predicates = dict(
        responses=lit(True),
        successes=is_success(),
        refused=is_rejected(),
        unavailable=is_unavailable(),
    )
    health_metrics = {
        "failure_rate": (col("responses") - col("successes")) / col("responses"),
        "outage": 2 * col("unavailable") > col("responses"),
    }

    def process_batch(batch: DataFrame, state: JobState, commit: Commit) -> None:
        new_df, previous_df = _append_to_seen(batch.distinct(), commit)
        if previous_df is not None:
            new_df = new_df.join(previous_df, "response_id", "left_anti")
        window_start = window("hour_start", "3 hours", "1 hour")["start"].alias(
            "window_start"
        )
        counts = new_df.groupBy(window_start).agg(
            *(count_if(expr).alias(name) for name, expr in predicates.items())
        )
        if state.has("windows"):
            previous_counts = state.read("windows").select(
                "window_start", struct(*predicates).alias("before")
            )
            totals = {
                name: col(name) + zeroifnull(col("before")[name]) for name in predicates
            }
            counts = (
                counts.join(previous_counts, "window_start", "left")
                .withColumns(totals)
                .drop("before")
            )
        commit.merge(
            "windows", as_upserts(counts.withColumns(health_metrics)), ["window_start"]
        )

    sync_responses = responses.filter(col("queue_id").isNotNull()).withColumn(
        "hour_start", utc_hour("received_at")
    )
    return commit_each_batch(
        sync_responses.select("hour_start", "response_id", "status"),
        state_dir,
        process_batch,
    )


def delivery_health_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the stored responses and return each window's counts, failure rate and outage flag."""
    state_dir = state_dir or scratch_folder(spark, "delivery-health")
    job = partial(monitor_delivery_health, state_dir=state_dir)
    return backfill(spark, data_dir, "http_responses", state_dir, job, batches).read(
        "windows"
    )
