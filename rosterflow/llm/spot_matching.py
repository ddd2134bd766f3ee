"""Cluster documents with a set similarity join on their spot signatures.

Three filters reduce the number of candidate pairs:

- Length filter: sets of very different lengths cannot be similar, so fingerprints are partitioned by length and
  matched only against the same and the next partition.
- Prefix filter: the inverted index holds only each set's rarest signatures, since similar sets must share one of
  them. A set with enough unique signatures appears in no posting list.
- Positional filter: a pair is compared only if the remaining signatures of both sets could reach the threshold, and a
  posting is kept only if that is possible for some candidate. Pages that share only a template are thus never paired.
"""

from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    md5,
    min_by,
    row_number,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.llm.corpus import with_surrogate_key
from rosterflow.llm.spot_signatures import (
    SpotSignatureConfig,
    jaccard_similarity,
    spot_signatures,
)
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

_POSTING_LIST_KEY = ["signature", "partition"]
# A posting holds a set's id, length and rank: the number of its signatures at least as frequent as the indexed one.
_POSTING_COLUMNS = ["node", "length", "rank"]
_EPSILON = 1e-6


def cluster_by_spot_signatures(
    docs: DataFrame,
    threshold: float = 0.8,
    rule: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least ``threshold``.

    Returns ``(doc_id, class_id)``, where ``class_id`` is the smallest id in the cluster. The result is exact.
    Fingerprints are deduplicated before matching. Each member of a posting list is first compared with one candidate,
    then only with members not yet known to be in its cluster, so the number of comparisons for a large group of
    near-duplicates is linear in its size.

    Null texts and texts without words form one cluster. Duplicate rows share a cluster, and ``class_id`` is null only
    if every id in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    doc_signatures = with_surrogate_key(docs).select(
        "key", "doc_id", spot_signatures("text", rule).alias("signatures")
    )
    fingerprints = materialize(
        doc_signatures.withColumn("digest", unhex(md5(to_json("signatures")))),
        "spot-prints",
    ).rows
    nodes = materialize(
        fingerprints.groupBy("digest").agg(F.min("key").alias("node")), "spot-nodes"
    ).rows
    members = materialize(
        lookup(fingerprints.drop("signatures"), nodes, ["digest"]).drop("digest"),
        "spot-members",
    ).rows
    signature_sets = fingerprints.selectExpr("key AS node", "signatures")
    duplicates = members.filter("key <> node").select(col("key").alias("node"))
    postings = materialize(
        _build_prefix_index(
            signature_sets.join(duplicates, "node", "left_anti"), threshold
        ),
        "spot-postings",
    ).rows
    index = materialize(_with_first_candidate(postings, threshold), "spot-index").rows

    initial_edges = _verify_candidate_pairs(index, signature_sets, threshold)
    edges = initial_edges.union(
        _verify_candidate_pairs(
            _unsettled_pairs(_with_component(index.drop("other"), initial_edges)),
            signature_sets,
            threshold,
        )
    )

    clustered = _with_component(members, edges)
    cluster_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("class_id")),
        "spot-names",
    ).rows
    return lookup(clustered, cluster_ids, ["component"]).select("doc_id", "class_id")


def length_partition_bounds(threshold: float) -> list[int]:
    """Return each partition's minimum set length, so that similar sets fall in the same or adjacent partitions."""
    bounds = [1]
    while bounds[-1] < 2**31:
        bounds.append(floor(bounds[-1] / min(threshold, 0.9)) + 1)
    return bounds


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings for each set's k + 1 rarest signatures, where k is the most a similar set can be missing."""
    postings = signature_sets.select(
        "node",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter("count > 1"), "shared-signatures"
    ).rows
    # Rank by descending frequency so that signatures unique to one set need no rank.
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "signature")
    )
    ranked = lookup(postings, shared_signatures, ["signature"], "inner").withColumn(
        "rank", rank
    )
    prefix_postings = ranked.filter(col("rank") >= threshold * col("length") - _EPSILON)
    bounds = typed_literal(length_partition_bounds(threshold), "array<bigint>")
    partition_id = size(
        F.filter(bounds, lambda lower_bound: lower_bound <= col("length"))
    )
    return prefix_postings.select(
        "signature",
        explode(array(partition_id, partition_id + 1)).alias("partition"),
        *_POSTING_COLUMNS,
    )


def _min_required_overlap(other_length_col: str, threshold: float) -> Column:
    """Return the overlap a posting's set needs with a set of the given length to reach ``threshold``.

    At the rarest signature two sets share, each set's rank is an upper bound on their overlap.
    """
    return (
        threshold / (1 + threshold) * (col("length") + col(other_length_col)) - _EPSILON
    )


def _with_first_candidate(postings: DataFrame, threshold: float) -> DataFrame:
    """Keep the postings that could produce a match, and add each one's first candidate as ``other``.

    The shorter of two similar sets is a *hub*: its rank meets the required overlap for a set of its own length. A
    posting list therefore needs a hub, and each posting must be able to match the shortest hub. The first hub is
    preferred when it could match, as it is more likely to be in the list's largest group of near-duplicates.
    """
    posting = struct(*_POSTING_COLUMNS)
    hubs = postings.filter(col("rank") >= _min_required_overlap("length", threshold))
    candidate_hubs = hubs.groupBy(*_POSTING_LIST_KEY).agg(
        F.min(posting).alias("first"),
        min_by(posting, struct("length", "node")).alias("shortest"),
    )
    with_hubs = lookup(
        postings,
        materialize(candidate_hubs, "spot-hubs").rows,
        _POSTING_LIST_KEY,
        "inner",
    )
    eligible_postings = with_hubs.filter(
        col("rank") >= _min_required_overlap("shortest.length", threshold)
    )
    can_match_first = least("rank", "first.rank") >= _min_required_overlap(
        "first.length", threshold
    )
    candidate = when(
        can_match_first & (col("node") != col("first.node")), col("first")
    ).otherwise(col("shortest"))
    return eligible_postings.select(
        *_POSTING_LIST_KEY, *_POSTING_COLUMNS, candidate.alias("other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare each posting with its ``other`` candidate and return edges ``(a, b)`` for pairs meeting ``threshold``."""
    min_overlap = _min_required_overlap("other.length", threshold)
    endpoints = least("node", "other.node").alias("a"), greatest(
        "node", "other.node"
    ).alias("b")
    ordered_pairs = pairs.filter(least("rank", "other.rank") >= min_overlap).select(
        *endpoints
    )
    candidates = materialize(
        ordered_pairs.filter("a < b").distinct(), "spot-candidates"
    ).rows
    candidate_nodes = candidates.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    candidate_sets = materialize(
        signature_sets.join(candidate_nodes, "node", "left_semi"), "spot-sets"
    ).rows
    with_left = lookup(candidates, candidate_sets.toDF("a", "left"), ["a"])
    with_both = lookup(
        with_left, candidate_sets.toDF("b", "right"), ["b"], like=candidates
    )
    is_similar = jaccard_similarity(
        col("left"), col("right"), at_least=threshold
    ).isNotNull()
    return materialize(with_both.filter(is_similar).select("a", "b"), "spot-links").rows


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    labelled = lookup(rows, connected_components(links), ["node"])
    return materialize(
        labelled.withColumn("component", coalesce("component", "node")),
        "spot-components",
    ).rows


def _unsettled_pairs(index: DataFrame) -> DataFrame:
    """Pair each posting with the ``other`` postings in its list that belong to a different component.

    Every such pair has a member outside the list's largest component, so that component is never joined to itself.
    """
    component_sizes = index.groupBy(*_POSTING_LIST_KEY, "component").count()
    largest_components = component_sizes.groupBy(*_POSTING_LIST_KEY).agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    remaining_postings = materialize(
        lookup(
            index, largest_components, [*_POSTING_LIST_KEY, "component"], "left_anti"
        ),
        "spot-outsiders",
    ).rows
    candidates = remaining_postings.select(
        *_POSTING_LIST_KEY,
        struct(*_POSTING_COLUMNS).alias("other"),
        col("component").alias("other_component"),
    )
    return index.join(candidates, _POSTING_LIST_KEY).filter(
        "component <> other_component"
    )
