"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks. Distinct
fingerprints are therefore bucketed by the value of each block and compared only within a bucket. Oversized buckets
are split the same way, using the bits that still vary among their members. This preserves connectivity and bounds
the size of any bucket a task has to hold.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    shiftleft,
    transform,
)

from rosterflow.llm.corpus import with_surrogate_key
from rosterflow.llm.texts import WHITESPACE_SPLIT_TABLE, WordBuffer, slice_text_batches
from rosterflow.llm.vectors import expand_group_indices
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

# Maximum bucket size for direct pairwise comparison of fingerprints.
MAX_BUCKET = 512
_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, fingerprint, class_id, class_size, is_first)`` per document.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 shingle hashes, including repeated shingles; ties give 0. A text with too few words forms a
    single shingle. A cluster is a connected component of documents linked by a Hamming distance of at most
    ``max_distance``. Its ``class_id`` is the id of its first document in corpus order.

    Null and blank texts get fingerprint 0 and are clustered normally. Long texts are not truncated.
    Duplicate rows share a cluster, and null ids sort last. Other columns are ignored regardless of name,
    and empty input returns no rows.
    """
    return _assign_clusters(with_surrogate_key(docs), shingle_words, max_distance).drop(
        "key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each :func:`cluster_by_simhash` cluster, preserving all columns."""
    documents = with_surrogate_key(docs)
    duplicate_keys = (
        _assign_clusters(documents, shingle_words, max_distance)
        .filter(~col("is_first"))
        .select("key")
    )
    return documents.join(
        materialize(duplicate_keys, "near-copies").rows, "key", "left_anti"
    ).select("row.*")


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    require_positive(shingle_words=shingle_words)
    schema = "key bigint, doc_id bigint, fingerprint bigint"
    hashed = documents.select("key", "doc_id", "text").mapInArrow(
        partial(_compute_fingerprints, size=shingle_words), schema
    )
    fingerprints = materialize(hashed, "simhashes").rows
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    labelled = lookup(fingerprints, components, ["fingerprint"])
    members = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint")),
        "classes",
    ).rows
    cluster_stats = members.groupBy("component").agg(
        F.min("key").alias("first_key"),
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
    )
    clustered = lookup(
        members,
        materialize(cluster_stats.filter("class_size > 1"), "leaders").rows,
        ["component"],
    )
    return clustered.select(
        *fingerprints.columns,
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (coalesce("first_key", "key") == col("key")).alias("is_first"),
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBuffer(batch["text"], WHITESPACE_SPLIT_TABLE)
        widths = np.minimum(words.counts, size)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        doc_idx, shingle_idx = expand_group_indices(shingle_counts)
        first_words = words.bounds[doc_idx] + shingle_idx
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            (words.starts[first_words + widths[doc_idx]] - 1).tolist(),
            strict=True,
        )
        data, hash_fn = words.data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.array(
            [hash_fn(data[start:end], _SEED) for start, end in byte_ranges], "<u8"
        )

        # Deriving bit counts from per-document byte histograms is 8x less work than counting bits directly.
        histograms = (
            np.bincount(doc_idx * 256 + byte, minlength=256 * len(batch))
            for byte in _byte_columns(hashes)
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        fingerprints = (
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "fingerprint": fingerprints,
            }
        )


def _byte_columns(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8).T


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance``."""
    if not 0 <= max_distance <= 8:
        raise ValueError(f"max_distance must be 0 to 8, not {max_distance}")
    deduped = fingerprints.select("fingerprint").distinct()
    members = deduped.select(
        "fingerprint", explode(array(*_initial_masks(max_distance + 1))).alias("mask")
    )
    bucket_key, edges = ["mask", "value"], []
    while True:
        masked = members.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
        members = materialize(masked, "blocks").rows
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = members.groupBy(*bucket_key).agg(
            count("*").alias("size"), varying_bits
        )
        refined_masks = _refine_masks(col("varying"), max_distance + 1).alias("finer")
        oversized = materialize(
            bucket_stats.filter(col("size") > MAX_BUCKET).select(
                *bucket_key, refined_masks
            ),
            "crowded-blocks",
        )

        small_bucket_members = (
            lookup(members, oversized.rows, bucket_key, "left_anti")
            if oversized.size
            else members
        )
        buckets = (
            small_bucket_members.groupBy(*bucket_key)
            .agg(collect_list("fingerprint").alias("prints"))
            .filter(F.size("prints") > 1)
        )
        edges.append(
            buckets.mapInArrow(
                partial(_spanning_edges, max_distance=max_distance),
                "a bigint, b bigint",
            )
        )
        if not oversized.size:
            return materialize(
                reduce(DataFrame.union, edges).distinct(), "simhash-links"
            ).rows
        members_to_split = lookup(members, oversized.rows, bucket_key, "inner")
        members = members_to_split.select(
            "fingerprint", explode("finer").alias("mask")
        ).distinct()


def _initial_masks(num_blocks: int) -> list[Column]:
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        lit(mask).cast("bigint")
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]


def _refine_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Build one mask per block from the bucket's constant bits and a round-robin share of its varying bits.

    An oversized bucket has at least as many varying bits as blocks, so every mask is guaranteed to split it.
    """
    single_bits = array(*(shiftleft(lit(1).cast("bigint"), bit) for bit in range(64)))
    bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bucket's pairs within ``max_distance``, emitting at most one edge per member."""
    for batch in batches:
        fingerprints = batch["prints"].flatten().to_numpy()
        sizes = batch["prints"].value_lengths().to_numpy()
        bucket_idx, position = expand_group_indices(sizes)
        remaining = sizes[bucket_idx] - position - 1
        root = np.arange(len(fingerprints))
        left = root.copy()
        for offset in range(1, sizes.max(initial=0)):
            left = left[remaining[left] >= offset]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            while len(matches := matches[root[matches] != root[matches + offset]]):
                a, b = root[matches], root[matches + offset]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
        is_non_root = fingerprints != fingerprints[root]
        yield pa.record_batch(
            {"a": fingerprints[root][is_non_root], "b": fingerprints[is_non_root]}
        )
