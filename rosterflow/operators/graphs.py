"""Iterative graph operators. On a chain, the number of passes is logarithmic in the chain's length.

Each pass is materialized to the checkpoint directory, so its joins read plain tables and adaptive query
execution can split skewed partitions.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from rosterflow.operators.changes import union_all
from rosterflow.storage.scratch import (
    MaterializedTable,
    run_concurrently,
    materialize,
    read_parts,
)

# Maximum number of edges a task buffers in memory. May be exceeded by up to one Arrow batch.
EDGES_PER_CHUNK = 500_000
# Cap shortcut length, which could otherwise double indefinitely around a cycle.
_MAX_SHORTCUT_LENGTH = 1 << 28


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the undirected bigint edges ``(a, b)``, ignoring self-loops.

    A component's ID is an arbitrary one of its nodes. Uses randomized contraction (Bögeholz, Brand and Todor,
    2020): each node is relabeled with the known reachable node of lowest pseudo-random rank, and the resulting
    self-loops are dropped. Each task resolves connectivity transitively within its local edges.
    """
    mappings = []
    remaining_edges = edges.filter(col("a") != col("b"))
    while True:
        mapping = materialize(
            _assign_min_rank_components(remaining_edges, seed=len(mappings)),
            "component-names",
        ).rows
        mappings.append(mapping)
        contracted = materialize(
            _relabel_edges(remaining_edges, mapping), "component-edges"
        )
        if not contracted.size:
            break
        remaining_edges = contracted.rows

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components, "components").rows if mappings else components


def _assign_min_rank_components(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}") for endpoint in "ab"),
    )
    local_components = ranked.mapInArrow(
        _contract_chunks, "node bigint, component bigint, rank bigint"
    )
    return local_components.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    relabeled = (
        edges.join(names.toDF("a", "x"), "a")
        .join(names.toDF("b", "y"), "b")
        .filter(col("x") != col("y"))
    )
    return relabeled.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each endpoint to the lowest-ranked node reachable through the given edges."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    # xxhash64 of a bigint is one-to-one, so ranks uniquely identify nodes.
    ranks, first_indices, inverse_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    a, b = np.split(inverse_indices, 2)
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )


def traverse_chains(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(start, node, steps)`` for every node reachable from each ``start``, including itself at 0 steps.

    ``links`` is ``(node, next)`` with at most one row per node. Traversal stops at a missing link or before
    revisiting a node. Uses pointer jumping: each pass doubles the path and jump lengths and stores only new rows.
    """
    visited = initial = start_nodes.select(
        "start", col("start").alias("node"), lit(0).cast("bigint").alias("steps")
    )
    jumps = links.select("node", "next")
    stride = 1
    passes = []
    while True:
        extended = visited.join(jumps, "node").select(
            "start", "next", col("steps") + stride
        )
        distances = (
            visited.union(extended)
            .groupBy("start", "node")
            .agg(F.min("steps").alias("steps"))
        )
        next_jumps = (
            jumps.toDF("node", "via").join(jumps.toDF("via", "next"), "via").drop("via")
        )
        pass_output = materialize(
            union_all(distances.filter(col("steps") >= stride), next_jumps),
            "chains",
            longest=F.max("steps"),
        )
        passes.append(pass_output)
        visited = initial.union(
            _read_pass_outputs(passes)
            .filter(col("start").isNotNull())
            .select(initial.columns)
        )
        jumps = pass_output.rows.filter(col("start").isNull()).select("node", "next")
        stride = 2 * stride
        if pass_output.metrics["longest"] != stride - 1:
            return visited


def distances_to_labels(edges: DataFrame, labeled_nodes: DataFrame) -> DataFrame:
    """Return ``(node, label, steps)``, the shortest distance from each node to any node with that label.

    Searches the directed ``(source, target)`` edges backwards from the ``(node, label)`` rows. Each pass expands
    only the distances that the previous pass improved, and stores only improvements. No pairwise distances are
    stored, apart from at most two shortcuts per node per pass. Shortcuts double in length, so chains, cycles and
    trees take a logarithmic number of passes, and no graph takes more passes than its depth.
    """
    edges = edges.filter(col("source") != col("target")).select(
        "source", "target", lit(1).alias("length")
    )
    # Pick one incoming and one outgoing edge per node, so that repeatedly following either kind never branches.
    incoming = edges.groupBy("target", "length").agg(
        F.min("source").alias("source"), lit("in").alias("kind")
    )
    outgoing = edges.groupBy("source", "length").agg(
        F.min("target").alias("target"), lit("out").alias("kind")
    )
    current_shortcuts = union_all(incoming, outgoing)
    all_edges = edges
    distances = frontier = initial = labeled_nodes.select(
        "node", "label", lit(0).alias("steps")
    )
    passes = []
    while True:
        frontier_edges = frontier.join(all_edges, col("node") == col("target"))
        candidates = frontier_edges.selectExpr(
            "source AS node", "label", "steps + length AS offered"
        )
        shortest = (
            union_all(candidates, distances)
            .groupBy("node", "label")
            .agg(F.min("offered"), F.min("steps"))
        )
        improved = (
            shortest.toDF("node", "label", "steps", "before")
            .filter("before IS NULL OR steps < before")
            .drop("before")
        )
        writes = partial(materialize, improved, "distances"), partial(
            materialize, _double_shortcuts(current_shortcuts), "shortcuts"
        )
        updates, shortcuts = run_concurrently(edges.sparkSession, *writes)
        if not updates.size:
            return distances.groupBy("node", "label").agg(F.min("steps").alias("steps"))
        passes.append((updates, shortcuts))
        all_updates, all_shortcuts = map(_read_pass_outputs, zip(*passes, strict=True))
        frontier = updates.rows
        distances = initial.union(all_updates)
        current_shortcuts = shortcuts.rows
        all_edges = edges.union(all_shortcuts.drop("kind"))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_hops = shortcuts.selectExpr("kind", "source AS target", "target AS beyond")
    joined = shortcuts.filter(col("length") < _MAX_SHORTCUT_LENGTH).join(
        next_hops, ["kind", "target"]
    )
    return joined.filter("source <> beyond").selectExpr(
        "source", "beyond AS target", "2 * length AS length", "kind"
    )


def _read_pass_outputs(passes: Sequence[MaterializedTable]) -> DataFrame:
    """Read all pass outputs in a single scan, so the query plan does not grow with each pass."""
    df = passes[0].rows
    return read_parts(
        df.sparkSession, df.schema, *(table.path for table in passes if table.size)
    )
