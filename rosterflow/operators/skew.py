"""Utilities for mitigating data skew by distributing hot keys across tasks.

A single contact, list or owner can account for a large share of a table, and a regular join or window sends all
of those rows to one task. Both utilities detect hot keys from a small sample and special-case only those keys.
Sampling affects how evenly the work is distributed, never the result.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from rosterflow.functions.arrays import typed_literal
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.ordering import Order, sort_key

# Sample one in every N rows.
SAMPLE_EVERY = 250
# A key is split only if its sampled row count exceeds this threshold.
SAMPLES_PER_PIECE = 16
# Use several slices per shuffle partition so that hash partitioning distributes them evenly.
SLICES_PER_PARTITION = 8
# Maximum slice count, which also bounds the data this module collects or broadcasts.
MAX_SLICES = 8_192

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _slice_count(rows: DataFrame) -> int:
    return min(
        SLICES_PER_PARTITION
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with a bounded number of rows per key, salting the hot keys of ``rows``.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not true of an aggregated
    table. Pass ``like`` to sample a DataFrame that has the same keys as ``rows`` but is cheaper to read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    sample_source = rows if like is None else like
    hot_hashes = (
        [] if _will_be_broadcast(lookup_df) else _hot_key_hashes(sample_source, on)
    )
    if not hot_hashes:
        return rows.join(lookup_df, list(on), how)
    # Equal values of different types hash differently, so cast the join keys to the same type on both sides.
    key_hash = xxhash64(
        *(col(key).try_cast(sample_source.schema[key].dataType) for key in on)
    )
    num_salts = when(key_hash.isin(hot_hashes), _slice_count(rows)).otherwise(1)
    # Salting by input partition id also spreads identical rows, and is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's broadcast threshold. Broadcast joins need no salting."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], max_keys: int = 200
) -> list[int]:
    """Return the hashes of the most frequent keys. Any omitted key has less than ``1 / max_keys`` of the rows."""
    sample = rows.select(xxhash64(*keys).alias("key")).sample(1 / SAMPLE_EVERY, seed=0)
    hot_keys = sample.groupBy("key").count().filter(col("count") > SAMPLES_PER_PIECE)
    return [
        row.key for row in hot_keys.orderBy(desc("count")).limit(max_keys).collect()
    ]


class SkewPartitioner:
    """Range-partitions each skewed group into contiguous slices of roughly equal size.

    Boundaries are computed from a single sample of ``like`` and apply to any DataFrame with the same key and sort
    columns. The sort key should be unique within a group, because tied rows fall into the same slice.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Order):
        sort_cols = [
            column.alias(f"by_{i}") for i, column in enumerate(sort_key(like, order))
        ]
        self._group = xxhash64(lit(0), *keys)
        self._place = struct(self._group.alias("group"), *sort_cols)
        self._cuts = self._choose_cuts(like, xxhash64(*keys, *order))

    @property
    def is_needed(self) -> bool:
        """Whether any group is large enough to be split."""
        return bool(self._cuts)

    def in_cut_group(self) -> Column:
        """Return a predicate that matches rows in skewed groups."""
        return self._group.isin(list({group for group, _, _ in self._cuts}))

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the zero-based slice number in sort order, or null for unsplit groups."""
        _, slice_numbers, json_bounds = zip(*self._cuts, strict=True)
        search_df = rows.withColumns(
            {"_place": when(self.in_cut_group(), self._place), "_index": lit(-1)}
        )
        bounds = from_json(
            lit(f"[{','.join(json_bounds)}]"),
            ArrayType(search_df.schema["_place"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        range_key = col("_place")
        index = col("_index")

        # Binary search for the last boundary at or before each row, unrolled so that Spark can compile it.
        for bit in reversed(range(len(json_bounds).bit_length())):
            probe = index + (1 << bit)
            search_df = search_df.withColumn(
                "_index", when(range_key >= get(bounds, probe), probe).otherwise(index)
            )
        bound_slice_no = get(typed_literal(slice_numbers, "array<int>"), index)
        slice_no = when(
            get(bounds, index)["group"] == range_key["group"], bound_slice_no
        ).when(range_key.isNotNull(), 0)
        return with_columns_once(search_df, **{name: slice_no}).drop("_place", "_index")

    def _choose_cuts(
        self, rows: DataFrame, row_hash: Column
    ) -> list[tuple[int, int, str]]:
        """Return ``(group hash, slice number, JSON lower bound)`` in sort order, omitting each group's first slice."""
        sample_size = _slice_count(rows) * SAMPLES_PER_PIECE
        sample = (
            rows.filter(row_hash % SAMPLE_EVERY == 0)
            .groupBy(pmod(xxhash64(row_hash), lit(sample_size)))
            .agg(min_by(self._place, row_hash).alias("place"))
            .orderBy("place")
            .limit(sample_size)
            .select("place.group", to_json("place", _MICROSECOND_TIMESTAMP_OPTIONS))
        )
        bounds = []
        for group, group_rows in groupby(sample.collect(), key=lambda row: row.group):
            slice_starts = list(group_rows)[SAMPLES_PER_PIECE::SAMPLES_PER_PIECE]
            bounds += [
                (group, slice_no, json_bound)
                for slice_no, (_, json_bound) in enumerate(slice_starts, 1)
            ]
        return bounds
