"""Change sets: upserts and deletes for a keyed table.

A change set has the table's columns plus a ``removed`` flag, with at most one row per key. Computing changes
separately from applying them lets a small incremental run store only its delta.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

REMOVED = "removed"


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def as_upserts(df: DataFrame) -> DataFrame:
    """Return a change set that upserts these rows, fully replacing existing rows with the same key."""
    return df.withColumn(REMOVED, lit(False))


def as_deletes(keys: DataFrame) -> DataFrame:
    """Return a change set that deletes the rows with these keys."""
    return keys.withColumn(REMOVED, lit(True))


def apply_changes(
    table: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the table with the change set's upserts and deletes applied."""
    unchanged = table.join(changes.select(*key_columns), list(key_columns), "left_anti")
    return union_all(unchanged, changes.filter(~col(REMOVED))).select(table.columns)
