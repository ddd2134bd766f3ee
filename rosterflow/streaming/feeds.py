"""Maintain a table of the latest version of each entry from a stream of fetched pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.changes import as_upserts, union_all
from rosterflow.operators.feeds.pages import fetched_pages, page_entries
from rosterflow.storage.scratch import run_concurrently, materialize, scratch_folder
from rosterflow.storage.state import Commit, JobState, touched_buckets
from rosterflow.streaming.backfill import BATCHES, backfill
from rosterflow.streaming.runner import commit_each_batch

_ENTRY_FIELDS = ("entry_id", "title", "updated")


def follow_pages(
    responses: DataFrame, state_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataStreamWriter:
    """Return a writer that upserts each batch into ``entries`` and logs unparseable pages to ``quarantine``.

    The ``pages`` table tracks processed responses, so duplicates are dropped no matter how late they arrive.
    """

    def process_batch(batch: DataFrame, state: JobState, commit: Commit) -> None:
        id_bounds = {"first": F.min("response_id"), "last": F.max("response_id")}
        buckets = {
            "pages": touched_buckets("response_id"),
            "entries": touched_buckets("entry_id"),
        }
        parsed = materialize(
            page_entries(batch, _ENTRY_FIELDS, namespaces),
            "page-entries",
            **id_bounds,
            **buckets
        )
        new_df, metrics = parsed.rows, parsed.metrics
        if state.has("pages"):
            in_range = col("response_id").between(metrics["first"], metrics["last"])
            processed_pages = state.read("pages", metrics["pages"]).filter(in_range)
            new_df = new_df.join(processed_pages, "response_id", "left_anti")
        versions = new_df.filter(col("entry_id") != "").selectExpr(
            *_ENTRY_FIELDS, "response_id", "pos", "1L AS copies"
        )
        if state.has("entries"):
            entry_ids = versions.select("entry_id").distinct()
            versions = union_all(
                versions,
                state.read("entries", metrics["entries"]).join(
                    entry_ids, "entry_id", "left_semi"
                ),
            )

        commit.cluster("pages", "response_id")
        commit.cluster("entries", "entry_id")
        run_concurrently(
            state.spark,
            partial(
                commit.merge,
                "entries",
                as_upserts(_get_latest_entries(versions)),
                ["entry_id"],
            ),
            partial(
                commit.append,
                "pages",
                new_df.filter(col("pos") <= 1).select("response_id"),
            ),
            partial(
                commit.log,
                "quarantine",
                new_df.filter(col("error").isNotNull()).select(*batch.columns, "error"),
            ),
        )

    return commit_each_batch(fetched_pages(responses), state_dir, process_batch)


def _get_latest_entries(versions: DataFrame) -> DataFrame:
    """Return each entry's latest version by ``updated``. Ties go to the last fetched; null timestamps rank lowest."""
    latest = F.max(struct("updated", "response_id", "pos", "title")).alias("winner")
    entries = versions.groupBy("entry_id").agg(latest, F.sum("copies").alias("copies"))
    return entries.select(
        "entry_id",
        "winner.title",
        "winner.updated",
        "winner.response_id",
        "winner.pos",
        "copies",
    )


def feed_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batches: int = BATCHES,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Stream the stored pages and return the latest version of each entry with its occurrence count."""
    state_dir = state_dir or scratch_folder(spark, "entries")
    job = partial(follow_pages, state_dir=state_dir, namespaces=namespaces)
    return (
        backfill(spark, data_dir, "http_responses", state_dir, job, batches)
        .read("entries")
        .drop("pos")
    )
