"""Backfill a streaming job by replaying a stored table in batches until the job has caught up.

Both ordered and unordered backfills can resume from the same state directory after an interruption.
"""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.operators.ordering import require_positive
from rosterflow.sources.tables import read_table, table_path
from rosterflow.storage.state import JobState

BATCHES = 3

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def backfill(
    spark: SparkSession,
    data_dir: str,
    name: str,
    state_dir: str,
    job: StreamingJob,
    batches: int,
) -> JobState:
    """Stream a table's files in arbitrary order and return the resulting job state.

    Files are read in place. A table with fewer files than batches is first copied and split into more files.
    """
    require_positive(batches=batches)
    df = read_table(spark, data_dir, name)
    input_state = JobState(spark, f"{state_dir}/input")
    if not input_state.version:
        path = table_path(data_dir, name)
        # A file stream requires a directory, so a single-file table is copied even for a single batch.
        if len(df.inputFiles()) < max(batches, 2):
            path = f"{input_state.folder}/{uuid4().hex}"
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet(path)
        input_state.begin().finish(path=path)

    path = input_state.values["path"]
    files_per_batch = math.ceil(
        len(spark.read.schema(df.schema).parquet(path).inputFiles()) / batches
    )
    # By default, a file stream skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    _run_available_now(job(reader.parquet(path)))
    return JobState(spark, state_dir)


def backfill_in_order(
    df: DataFrame, id_column: str, state_dir: str, job: StreamingJob, batches: int
) -> JobState:
    """Stream a table in ascending ID ranges and return the resulting job state.

    Each range is staged in the state directory only after the job has processed the previous one. A restart can
    write a range twice, so the job must ignore duplicates.
    """
    require_positive(batches=batches)
    spark = df.sparkSession
    input_state = JobState(spark, f"{state_dir}/input")
    path = f"{input_state.folder}/rows"

    def get_remaining_rows() -> DataFrame:
        return (
            df.filter(col(id_column) > input_state.values["last_id"])
            if input_state.version
            else df
        )

    quantiles = percentile_approx(
        id_column, [i / batches for i in range(1, batches + 1)], 100
    )
    boundaries, max_id = get_remaining_rows().agg(quantiles, F.max(id_column)).first()
    for upper_bound in sorted({*(boundaries or [])[:-1], max_id}):
        get_remaining_rows().filter(col(id_column) <= upper_bound).write.mode(
            "append"
        ).parquet(path)
        if upper_bound is not None:
            input_state.begin().finish(last_id=upper_bound)
        _run_available_now(job(spark.readStream.schema(df.schema).parquet(path)))
    return JobState(spark, state_dir)


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()
