"""Recovery, retry and reporting jobs based on stored directory responses."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.changes import union_all
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.answers import (
    MAX_ATTEMPTS,
    apply_responses_to_id_map,
    dead_letters,
    extract_error_codes,
    classify_retry_state,
    apply_responses_to_queue,
    successful_sends,
    unreadable_creates,
)
from rosterflow.operators.sync.rejections import (
    score_rejection_risk,
    train_rejection_model,
    rejection_labels,
)
from rosterflow.operators.sync.reports import status_report, summarize_responses
from rosterflow.plans.defaults import WATERMARK
from rosterflow.plans.sync.run import open_sync_state, requeue
from rosterflow.sources.schemas import DEAD_LETTERS, STORED_QUEUE
from rosterflow.sources.tables import read_table, read_tables
from rosterflow.storage.scratch import run_concurrently, materialize
from rosterflow.storage.state import JobState, publish

TRAINING_CUTOFF = datetime(2024, 1, 31, tzinfo=UTC)


def sync_resume_id_map(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Replay an interrupted run's stored but unapplied responses into the ID map, and return the map.

    Sends no requests. Writes the ``id_map`` and ``unreadable_creates`` tables, and stores the initial map in
    ``first_map`` and the applied responses in ``booked``. Later runs with the same ``state_dir`` merge new responses
    with those already applied, in response ID order.
    """
    responses_df, queue_df, id_map_df = read_tables(
        spark, data_dir, "http_responses", "sync_queue", "id_map"
    )
    state = JobState(spark, state_dir)
    commit, applied_dfs, write_tasks = state.begin(), [], []
    if state.version:
        applied_dfs, id_map_df = [state.read("booked")], state.read("first_map")
        responses_df = lookup(
            responses_df,
            applied_dfs[0].select("response_id"),
            ["response_id"],
            "left_anti",
        )
    else:
        write_tasks.append(partial(commit.replace, "first_map", id_map_df))
    new_sends = commit.append(
        "booked", successful_sends(responses_df, queue_df, namespaces)
    )
    if new_sends.size or not state.version:
        run_concurrently(
            spark,
            lambda: commit.replace(
                "id_map",
                apply_responses_to_id_map(
                    id_map_df, union_all(new_sends.rows, *applied_dfs)
                ),
            ),
            partial(
                commit.append, "unreadable_creates", unreadable_creates(new_sends.rows)
            ),
            *write_tasks,
        )
        commit.finish()
    return state.read("id_map")


def sync_resume_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Remove queue rows already delivered by an interrupted run, and return the remaining rows.

    Writes the remaining rows, with all columns, to the ``queue`` table. ``id_change`` indicates whether a row's
    remote ID was "filled" by a create, "cleared" by a delete or "kept" unchanged.
    """
    responses_df, queue_df = read_tables(
        spark, data_dir, "http_responses", "sync_queue"
    )
    sends_df = materialize(
        successful_sends(responses_df, queue_df, namespaces), "sends"
    ).rows
    remaining_df = publish(
        spark, output_dir, queue=apply_responses_to_queue(queue_df, sends_df)
    ).read("queue")
    return remaining_df.select(
        "queue_id", "contact_id", "remote_id", "is_deleted", "id_change"
    )


def retry_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Classify queue rows as completed, pending or dead-lettered based on their response history.

    Writes pending rows and their attempt counts to the ``queue`` table, and dead-lettered rows to ``dead_letters``.
    """
    responses_df, queue_df = read_tables(
        spark, data_dir, "http_responses", "sync_queue"
    )
    classified_df = materialize(
        classify_retry_state(queue_df, responses_df, max_attempts), "judged-rows"
    ).rows
    pending_df = classified_df.filter(col("state").isin("untried", "retry")).select(
        *queue_df.columns, "attempts"
    )
    publish(
        spark,
        output_dir,
        queue=pending_df,
        dead_letters=dead_letters(classified_df, responses_df),
    )
    return classified_df.select(
        "queue_id", "contact_id", "state", "attempts", "last_status"
    )


def requeue_dead_letters(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_refusals: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Requeue dead letters, except those that were superseded or repeatedly rejected by the directory.

    Operates on the sync state in ``state_dir``. A new state is initialized from the queue in ``data_dir``, using the
    stored responses to classify rows as completed, pending or dead-lettered. Returns each unfinished row's outcome.
    """
    state = open_sync_state(spark, state_dir)
    if state.version == 1 and not state.rough_size("queue") + state.rough_size(
        "dead_letters"
    ):
        _import_queue(
            state, *read_tables(spark, data_dir, "sync_queue", "http_responses")
        )
    return requeue(state, max_refusals).select(
        "queue_id", "contact_id", "state", "attempts", "refusals", "place_no"
    )


def _import_queue(
    state: JobState, queue_df: DataFrame, responses_df: DataFrame
) -> None:
    retry_state_df = classify_retry_state(queue_df, responses_df).withColumn(
        "reason", lit(None).cast("string")
    )
    classified = materialize(retry_state_df, "judged-rows", last_id=F.max("queue_id"))
    row_state = col("state")
    pending_df = classified.rows.filter(row_state.isin("untried", "retry"))
    dead_letters_df = dead_letters(classified.rows, responses_df).withColumnRenamed(
        "last_body", "last_error"
    )
    completed_df = classified.rows.filter(row_state.isin("done", "noop")).select(
        *STORED_QUEUE.names, lit(True).alias("ok")
    )
    commit = state.begin()
    stored_queue, *_ = run_concurrently(
        state.spark,
        partial(commit.replace, "queue", pending_df.select(STORED_QUEUE.names)),
        partial(
            commit.replace, "dead_letters", dead_letters_df.select(DEAD_LETTERS.names)
        ),
        partial(commit.log, "outcomes", completed_df),
    )
    commit.finish(
        queue_depth=stored_queue.size, last_queue_id=classified.metrics["last_id"] or 0
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's counts, summary message and cumulative number of processed rows."""
    return summarize_responses(read_table(spark, data_dir, "http_responses"))


def sync_status(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Return a single-row summary of sync progress and backlog."""
    return status_report(
        *read_tables(
            spark, data_dir, "sync_queue", "http_responses", "contacts", "change_log"
        ),
        watermark,
    )


def response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed response's status class and the error codes, reasons and inputs in its body."""
    return extract_error_codes(read_table(spark, data_dir, "http_responses"))


def delivery_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a rejection model on responses before ``cutoff``, and score the unlabeled, non-deleted queue rows.

    Writes the weights to the ``model`` table, which ``score_rejection_risk`` can use to score future queues.
    """
    responses_df, queue_df = read_tables(
        spark, data_dir, "http_responses", "sync_queue"
    )
    active_df = queue_df.filter(~col("is_deleted"))
    labels_df = rejection_labels(responses_df, cutoff)
    model_df = publish(
        spark,
        output_dir,
        model=train_rejection_model(active_df.join(labels_df, "queue_id")),
    ).read("model")
    return score_rejection_risk(
        active_df.join(labels_df, "queue_id", "left_anti"), model_df
    ).select("queue_id", "risk")
