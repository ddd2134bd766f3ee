"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike a checkpointed RDD, it also supports
column pruning and filter pushdown, and gives the planner an exact size for choosing a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MaterializedTable(NamedTuple):
    """A materialized table's path, DataFrame, row count and metrics observed during the write."""

    path: str
    rows: DataFrame
    size: int
    metrics: dict[str, Any]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _local_folder()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid4().hex}"


@cache
def _local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rosterflow-')}"


def read_parts(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet paths that share a schema, or return an empty DataFrame if no paths are given."""
    if not paths:
        return (
            spark.range(0)
            .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths)


def save(
    rows: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Write the rows to a new path, computing the given aggregates in the same pass."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(observation, count(lit(1)).alias("_size"), *aggregates)
    observed_df.write.parquet(path, partitionBy=partition_by)
    stats = dict(observation.get)
    return MaterializedTable(
        path,
        read_parts(rows.sparkSession, rows.schema, path),
        stats.pop("_size"),
        stats,
    )


def materialize(rows: DataFrame, label: str, **metrics: Column) -> MaterializedTable:
    """Compute the rows once and write them to the shared checkpoint directory."""
    return save(rows, scratch_folder(rows.sparkSession, label), **metrics)


def materialize_in_buckets(
    rows: DataFrame, label: str, key: str, buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key`` so that joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"rosterflow_{uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
    writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, label))
    # Spark reads bucketing metadata only from the catalog. Once resolved, the table can be dropped; its files remain.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
