"""Stream writers that apply each micro-batch to a job's state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.storage.state import Commit, JobState


def for_each_batch(
    stream: DataFrame, state_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler`` and checkpoints offsets in ``state_dir``.

    The caller sets the trigger and starts the query. Restarting with the same directory resumes from the checkpoint.
    """
    return stream.writeStream.option(
        "checkpointLocation", f"{state_dir}/_stream"
    ).foreachBatch(handler)


def commit_each_batch(
    stream: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, JobState, Commit], dict | None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to the job state exactly once.

    The batch ID is committed atomically with the writes and progress values from ``process_batch``,
    so an already committed batch is skipped if Spark replays it after a failure.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        state = JobState(batch.sparkSession, state_dir)
        if batch_id <= state.values.get("last_batch", -1):
            # Force evaluation: upstream stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        commit = state.begin()
        progress = process_batch(batch, state, commit) or {}
        commit.finish(last_batch=batch_id, **progress)

    return for_each_batch(stream, state_dir, commit_batch)
