"""Atomic commits for a job's tables and progress values.

Plain Parquet has no transactions, but a sync run must update its queue, ID map and directory atomically. Every
write therefore goes to a new path, and a small commit record, written last, lists the current paths::

    FOLDER/NAME/00000007-<token>/part-*.parquet
    FOLDER/_commits/00000007.json

A run that stops before committing leaves the previous state intact. Nothing is overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from rosterflow.operators.changes import REMOVED, apply_changes
from rosterflow.operators.ordering import Descending, first_per_key
from rosterflow.storage.files import SharedFolder
from rosterflow.storage.scratch import (
    MaterializedTable,
    run_concurrently,
    read_parts,
    save,
    scratch_folder,
)

# Once a table has more parts or change sets than this, the newest and smallest are compacted into one.
MAX_PARTS = 16
# Number of hash buckets used to sort a clustered table.
NUM_BUCKETS = 1_024

_VERSION, _BUCKET = "_version", "_bucket"


class JobState:
    """The latest committed state in ``folder``, which defaults to a new path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = SharedFolder(
            spark, str(folder or scratch_folder(spark, "job"))
        ).absolute_path()
        self._commits = SharedFolder(spark, f"{self.folder}/_commits")
        version = self._last_version()
        self._record = (
            self._read_record(version)
            if version
            else dict(version=0, values={}, tables={}, logs={})
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._record["version"]

    @property
    def values(self) -> dict[str, Any]:
        """The progress values of the latest commit."""
        return self._record["values"]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._record["tables"]

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read a table's current rows. A clustered table can be pruned to ``buckets``; see :func:`touched_buckets`."""
        if not self.has(name):
            raise KeyError(f"{self.folder} holds no table {name!r}")
        return _read_state_table(self.spark, self._record["tables"][name], buckets)

    def rough_size(self, name: str) -> int:
        """Return a table's approximate row count, ignoring change sets not yet compacted into its parts."""
        return sum(self._record["tables"][name]["parts"].values())

    def history(self, name: str) -> DataFrame:
        """Read the named log across all commits."""
        if name not in self._record["logs"]:
            raise KeyError(f"{self.folder} holds no log {name!r}")
        return _read_state_table(self.spark, self._record["logs"][name])

    def begin(self) -> "Commit":
        """Start the next commit."""
        return Commit(self, dict(self._record["tables"]), dict(self._record["logs"]))

    def advance(self, tables: dict, logs: dict, values: dict) -> None:
        """Publish a commit. Fails if another run has committed since this state was read."""
        record = {
            "version": self.version + 1,
            "values": {**self.values, **values},
            "tables": tables,
            "logs": logs,
        }
        self._commits.create_file(
            _commit_file_name(record["version"]), json.dumps(record)
        )
        self._record = record

    def _read_record(self, version: int) -> dict:
        return json.loads(self._commits.read_file(_commit_file_name(version)))

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the commit directory, which grows with every run.
        """
        bound = 1
        while self._commits.has_file(_commit_file_name(bound)):
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            key=lambda version: not self._commits.has_file(_commit_file_name(version)),
        )


class Commit:
    """A set of writes published atomically by :meth:`finish`. Different tables may be written concurrently."""

    def __init__(self, state: JobState, tables: dict, logs: dict):
        self.state = state
        self._tables = tables
        self._logs = logs
        self._clustering = {}

    def cluster(self, name: str, column: str) -> None:
        """Sort writes to the table by the hash bucket of ``column`` to enable data skipping on reads."""
        self._clustering[name] = column

    def adopt(self, name: str, schema: StructType, *paths: str) -> None:
        """Register existing Parquet paths as the table's data without copying. With no paths, the table is empty."""
        spark = self.state.spark
        parts = {
            SharedFolder(spark, path)
            .absolute_path(): read_parts(spark, schema, path)
            .count()
            for path in paths
        }
        self._tables[name] = _table_metadata(schema, parts)

    def replace(
        self, name: str, rows: DataFrame, **metrics: Column
    ) -> MaterializedTable:
        """Replace the table's contents."""
        saved = self._save(name, rows, metrics)
        self._tables[name] = _table_metadata(
            saved.rows.schema, {saved.path: saved.size}
        )
        return saved

    def route(self, rows: DataFrame, table: Column, **columns: Sequence[str]) -> None:
        """Replace several tables with a single partitioned write.

        ``table`` gives each row's target table, and ``columns`` maps each table name to its output columns.
        """
        row_counts = {name: count_if(col("table") == name) for name in columns}
        saved = save(
            rows.withColumn("table", table),
            self._new_path("-".join(columns)),
            "table",
            **row_counts,
        )
        for name, output_columns in columns.items():
            parts = (
                {f"{saved.path}/table={name}": saved.metrics[name]}
                if saved.metrics[name]
                else {}
            )
            self._tables[name] = _table_metadata(
                rows.select(*output_columns).schema, parts
            )

    def append(
        self, name: str, rows: DataFrame, **metrics: Column
    ) -> MaterializedTable:
        """Append to the table, writing only the new rows."""
        return self._append(self._tables, name, rows, metrics)

    def merge(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Apply a change set to the table using merge-on-read, writing only the changes."""
        table = self._tables.get(name) or _table_metadata(
            changes.drop(REMOVED).schema, {}
        )
        saved = self._save(
            name, changes.withColumn(_VERSION, lit(self.state.version + 1)), {}
        )
        self._tables[name] = self._extended(
            name, {**table, "key": list(key)}, "changes", saved
        )

    def log(self, name: str, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Append rows describing this commit to a log, readable through :meth:`JobState.history`."""
        return self._append(self._logs, name, rows, metrics)

    def open_log(self, name: str, schema: StructType) -> None:
        """Initialize an empty log so that its history can be read before any rows are written."""
        self._logs[name] = _table_metadata(schema, {})

    def finish(self, **values: Any) -> None:
        """Publish all writes along with the given progress values. Omitted values carry over."""
        self.state.advance(self._tables, self._logs, values)

    def _append(
        self, tables: dict, name: str, rows: DataFrame, metrics: dict[str, Column]
    ) -> MaterializedTable:
        saved = self._save(name, rows, metrics)
        tables[name] = self._extended(
            name,
            tables.get(name) or _table_metadata(saved.rows.schema, {}),
            "parts",
            saved,
        )
        return saved

    def _save(
        self,
        name: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        across_files: bool = False,
    ) -> MaterializedTable:
        if cluster_column := self._clustering.get(name):
            sort_keys = _BUCKET, xxhash64(*rows.columns)
            rows = rows.withColumn(_BUCKET, _bucket(cluster_column))
            rows = (
                rows.orderBy(*sort_keys)
                if across_files
                else rows.sortWithinPartitions(_BUCKET)
            )
        saved = save(rows, self._new_path(name), **metrics)
        return (
            saved._replace(rows=saved.rows.drop(_BUCKET)) if cluster_column else saved
        )

    def _new_path(self, name: str) -> str:
        return f"{self.state.folder}/{name}/{self.state.version + 1:08d}-{uuid4().hex}"

    def _extended(
        self, name: str, table: dict, kind: str, saved: MaterializedTable
    ) -> dict:
        """Return the table metadata with a segment added to its "parts" or "changes", compacting if needed.

        A segment is rewritten only together with newer ones totaling at least half its size. Write amplification
        therefore grows logarithmically with table size, not with the number of commits.
        """
        segments = (
            {**table[kind], saved.path: saved.size} if saved.size else table[kind]
        )
        table = {**table, kind: segments}
        if len(segments) <= MAX_PARTS:
            return table
        spark = self.state.spark
        if kind == "changes" and 2 * sum(segments.values()) >= sum(
            table["parts"].values()
        ):
            snapshot = self._save(
                name, _read_state_table(spark, table), {}, across_files=True
            )
            return _table_metadata(snapshot.rows.schema, {snapshot.path: snapshot.size})

        older, newer = dict(segments), {}
        while older and (
            len(newer) < 2 or next(reversed(older.values())) <= 2 * sum(newer.values())
        ):
            newer.update([older.popitem()])
        compacted = self._save(
            name,
            _read_parts_or_changes(spark, {**table, kind: newer}, kind),
            {},
            across_files=True,
        )
        return {**table, kind: {**older, compacted.path: compacted.size}}


def touched_buckets(column: str) -> Column:
    """Return an aggregate expression that collects the distinct hash buckets of a clustering column's values."""
    return collect_set(_bucket(column))


def publish(spark: SparkSession, folder: str | None, **tables: DataFrame) -> JobState:
    """Write a job's output tables to ``folder``, atomically replacing those of any earlier run."""
    state = JobState(spark, folder)
    commit = state.begin()
    run_concurrently(
        spark, *(partial(commit.replace, name, rows) for name, rows in tables.items())
    )
    commit.finish()
    return state


def publish_routed(
    folder: str | None, rows: DataFrame, table: Column, **columns: Sequence[str]
) -> JobState:
    """Like :func:`publish`, but split one DataFrame into several tables; see :meth:`Commit.route`."""
    state = JobState(rows.sparkSession, folder)
    commit = state.begin()
    commit.route(rows, table, **columns)
    commit.finish()
    return state


def publish_with_quarantine(
    folder: str | None,
    rows: DataFrame,
    name: str,
    columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> JobState:
    """Publish rows with a non-null ``error`` to the ``quarantine`` table and all others to the table ``name``."""
    table = when(col("error").isNull(), name).otherwise("quarantine")
    return publish_routed(
        folder,
        rows,
        table,
        **{name: columns, "quarantine": [*quarantine_columns, "error"]},
    )


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _bucket(column: str) -> Column:
    return pmod(xxhash64(column), lit(NUM_BUCKETS)).cast("int")


def _table_metadata(schema: StructType, parts: dict[str, int]) -> dict:
    """Build a table's commit record entry. Parts and change sets map paths to row counts, oldest first."""
    return {"schema": schema.jsonValue(), "parts": parts, "changes": {}}


def _read_state_table(
    spark: SparkSession, table: dict, buckets: Sequence[int] | None = None
) -> DataFrame:
    base_df = _read_parts_or_changes(spark, table, "parts", buckets)
    if not table["changes"]:
        return base_df
    return apply_changes(
        base_df, _read_parts_or_changes(spark, table, "changes", buckets), table["key"]
    )


def _read_parts_or_changes(
    spark: SparkSession, table: dict, kind: str, buckets: Sequence[int] | None = None
) -> DataFrame:
    """Read a table's "parts", or its "changes" deduplicated to the latest version per key."""
    schema = StructType.fromJson(table["schema"])
    if kind == "changes":
        schema.add(REMOVED, "boolean").add(_VERSION, "integer")
    if buckets is None:
        df = read_parts(spark, schema, *table[kind])
    else:
        bucket_filter = f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        df = (
            read_parts(spark, schema.add(_BUCKET, "integer"), *table[kind])
            .filter(bucket_filter)
            .drop(_BUCKET)
        )
    needs_dedup = kind == "changes" and len(table[kind]) > 1
    return (
        first_per_key(df, table["key"], [Descending(_VERSION)]) if needs_dedup else df
    )
