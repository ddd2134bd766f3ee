"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards, using only DataFrame expressions.

At each level, every child node gets an exponentially distributed arrival time from a hash of the row's key, with a rate
equal to its weight. The row is assigned to the child with the minimum time. A child's time depends on no weight but its
own, so changing a weight only moves rows into or out of the affected subtrees.

The last rack and region may be partially filled. They use their full-capacity weight plus a delay: the minimum time
over their existing shards less the minimum over all their slots. This keeps each shard's share proportional to its
weight for any shard count, and ensures that adding a shard only moves rows to the new shard.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    get,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.running import running_row_number, with_running


@dataclass(frozen=True)
class ShardTree:
    """Shard topology. Shards are numbered from 0, fill racks and regions in order, and have a default weight of 1.

    Each row computes one hash per child along its path, so large trees should use a similar fan-out at every level.
    """

    shards: int
    shards_per_rack: int = 5
    racks_per_region: int = 4
    weights: Mapping[int, float] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self):
        require_positive(
            shards=self.shards,
            shards_per_rack=self.shards_per_rack,
            racks_per_region=self.racks_per_region,
        )
        if not all(
            0 <= shard < self.shards and weight > 0
            for shard, weight in self.weights.items()
        ):
            raise ValueError("weights must be positive and belong to existing shards")

    def with_shard(
        self, df: DataFrame, key: str, output_col: str = "shard"
    ) -> DataFrame:
        """Add a column with the shard assigned to each row's key. Null is treated as a regular key."""
        regions, racks, shards = self._levels()
        no_delay = lit(0.0)
        with_rack = (
            df.withColumn("_draw", xxhash64(lit(self.seed), key))
            .withColumn("_rack_delay", shards.delay(no_delay))
            .withColumn(
                "_region",
                regions.fastest(lit(0), racks.delay(col("_rack_delay")))["node"],
            )
            .withColumn(
                "_rack", racks.fastest(col("_region"), col("_rack_delay"))["node"]
            )
        )
        sharded = with_columns_once(
            with_rack, **{output_col: shards.fastest(col("_rack"), no_delay)["node"]}
        )
        return sharded.drop("_draw", "_rack_delay", "_region", "_rack")

    def _levels(self) -> list["_Level"]:
        per_region = self.shards_per_rack * self.racks_per_region
        n_regions = -(-self.shards // per_region)
        slots = [
            float(self.weights.get(slot, 1)) for slot in range(n_regions * per_region)
        ]
        shapes = [
            (n_regions, per_region),
            (self.racks_per_region, self.shards_per_rack),
            (self.shards_per_rack, 1),
        ]
        levels = []
        for depth, (fan_out, span) in enumerate(shapes):
            weights = typed_literal(
                [sum(slots[i : i + span]) for i in range(0, len(slots), span)],
                "array<double>",
            )
            levels.append(_Level(depth, fan_out, weights, (self.shards - 1) // span))
        return levels


class _Level(NamedTuple):
    """One tree level: its fan-out, full-capacity node weights and the index of the last node that has a shard."""

    depth: int
    fan_out: int
    weights: Column
    last: int

    def fastest(self, parent: Column, last_delay: Column) -> Column:
        """Return ``(time, node)`` for the parent's non-empty child with the minimum arrival time."""

        def build_candidate(node: Column) -> Column:
            node_delay = (
                when(node < self.last, 0.0)
                .when(node == self.last, last_delay)
                .otherwise(inf)
            )
            return struct(
                (self._time(node) + node_delay).alias("time"), node.alias("node")
            )

        return _least([build_candidate(node) for node in self._children(parent)])

    def delay(self, last_delay: Column) -> Column:
        """Return the delay added to the last parent's arrival time to account for its empty slots."""
        parent = lit(self.last // self.fan_out)
        return self.fastest(parent, last_delay)["time"] - _least(
            [self._time(node) for node in self._children(parent)]
        )

    def _children(self, parent: Column) -> list[Column]:
        return [parent * self.fan_out + child for child in range(self.fan_out)]

    def _time(self, node: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("_draw", lit(self.depth), node), 12) + 0.5
        ) / float(1 << 52)
        return -log(uniform) / get(self.weights, node)


def _least(values: list[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def assign_shards(
    docs: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    The shard depends only on the ``key`` column and the tree, so duplicate rows are co-located, as are all null keys,
    and ``key="text"`` co-locates identical texts. Slots are contiguous from 0 within each shard, ordered by a hash of
    the ``order`` columns; tied rows get consecutive slots. Large shards are numbered in parallel slices. Texts (even
    null, empty or very long ones) and all other columns pass through unchanged. Empty input returns no rows.
    """
    packed = docs.select(
        struct("*").alias("row"), col(key).alias("key"), xxhash64(*order).alias("turn")
    )
    sharded = tree.with_shard(packed, "key")
    numbered = with_running(sharded, ["shard"], ["turn"], place=running_row_number())
    rack = floor(col("shard") / tree.shards_per_rack).cast("int")
    placement_cols = {
        "region": floor(rack / tree.racks_per_region).cast("int"),
        "rack": rack,
        "shard": col("shard"),
        "slot": col("place") - 1,
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in placement_cols
    ]
    return numbered.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in placement_cols.items())
    )
