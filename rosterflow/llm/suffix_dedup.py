"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. :mod:`suffix_selection` prunes suffixes that provably cannot affect the result.
2. Each task sorts its suffixes into runs, range-partitions them at sampled splitters and sends front-coded payloads.
3. A loser tree merges each range's payloads, yielding that partition of the suffix array and the longest common
   prefix (LCP) of adjacent suffixes. Adjacent suffixes that match to their full depth are occurrences of the same
   substring. Very large sorts also merge and repartition runs at intermediate hops; see :mod:`exchange`.

The sort follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from rosterflow.llm.corpus import with_surrogate_key, get_shuffle_partitions
from rosterflow.llm.exchange import Hop, exchange, pack, unpack
from rosterflow.llm.spans import remove_spans
from rosterflow.llm.string_merge import Entry, front_decode, merge_runs
from rosterflow.llm.suffix_selection import (
    select_suffixes,
    decode_suffixes,
    max_segment_length,
    suffix_count,
)
from rosterflow.llm.texts import TextBuffer, slice_text_batches
from rosterflow.llm.vectors import group_min, hash_short_ranges, batch_by_size, offsets
from rosterflow.storage.scratch import freeing_shuffle_files, materialize

# Corpus bytes per anchor bucket.
BYTES_PER_BUCKET = 6 << 20
# Size suffix array partitions by selected suffix count, since the fraction selected depends on the duplication rate.
SUFFIXES_PER_PART = 500_000
SUFFIXES_PER_RUN = 300_000
# Maximum partitions a run is sent to directly. Above this, an extra hop is cheaper than merging smaller payloads.
FAN_OUT = 4_096
# Caps the number of splitters. Above this, each range is hash-partitioned into lanes that are merged independently.
MAX_RANGES = 2_048
_SAMPLES_PER_RANGE = 32

# This byte never occurs in UTF-8, so it can terminate a suffix at its comparison depth.
_TERMINATOR_BYTE = 0xFF
_SUFFIX_DTYPE = np.dtype(
    [("key", "i8"), ("start", "i4"), ("depth", "u1"), ("shared", "u1")]
)


class _SuffixPartitioner(NamedTuple):
    """Partitions the suffix array across tasks. Suffixes are stored as rows of ``width`` bytes."""

    splitters: np.ndarray
    lanes: int
    width: int

    def of(self, strings: np.ndarray) -> np.ndarray:
        """Return the partition id for each row of bytes. Identical rows map to the same partition."""
        count, width = strings.shape
        range_ids = np.searchsorted(self.splitters, strings.view(f"S{width}").ravel())
        if self.lanes == 1:
            return range_ids
        hashes = hash_short_ranges(
            strings.ravel(), np.arange(count) * width, np.full(count, width)
        )
        return range_ids * self.lanes + (hashes % self.lanes).astype(np.int64)

    @property
    def total(self) -> int:
        """The total number of partitions."""
        return (len(self.splitters) + 1) * self.lanes


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings that occur in an earlier document, returning ``(doc_id, n_bytes, removed, kept)``.

    A byte is removed if it is in a substring of ``min_bytes`` (16 to 160) that also occurs in a document earlier in
    corpus order. Matches may overlap, never cross document boundaries, and are evaluated against the original input.
    ``removed`` lists the maximal spans. ``kept`` is binary because a span can end inside a multi-byte character.

    Nothing is removed from null texts or texts shorter than ``min_bytes``, and repetition within a single document is
    ignored. Long texts are searched in full. Among duplicate rows the first keeps its text, and null ids sort last.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if not 16 <= min_bytes <= 160:
        raise ValueError(f"min_bytes must be 16 to 160, not {min_bytes}")
    documents = with_surrogate_key(docs).select("key", "doc_id", "text")
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = 2 * get_shuffle_partitions(docs)
    selection = select_suffixes(
        documents, min_bytes, max(total_bytes // BYTES_PER_BUCKET, min_partitions)
    )
    with freeing_shuffle_files(docs.sparkSession):
        selected_suffixes = materialize(
            selection, "suffixes", suffixes=F.sum(suffix_count("chosen"))
        )

    num_partitions = max(
        (selected_suffixes.metrics["suffixes"] or 0) // SUFFIXES_PER_PART,
        min_partitions,
    )
    partitioner = _sample_splitters(documents, min_bytes, total_bytes, num_partitions)
    sort_fn = partial(_sort_runs, parts=partitioner)
    relay_fn = partial(_merge_and_send, parts=partitioner)
    docs_with_suffixes = documents.join(selected_suffixes.rows, "key", "left")
    duplicate_spans = exchange(
        docs_with_suffixes,
        partitioner.total,
        FAN_OUT,
        sort_fn,
        relay_fn,
        _find_duplicate_spans,
        "key bigint, start int, end int",
    )
    return remove_spans(documents, duplicate_spans)


def _sample_splitters(
    documents: DataFrame, window: int, total_bytes: int, num_partitions: int
) -> _SuffixPartitioner:
    """Build a partitioner from a bounded sample of suffixes. Splitters affect load balance, never the result."""
    num_ranges = min(num_partitions, MAX_RANGES)
    target_sample_size = num_ranges * _SAMPLES_PER_RANGE
    stride = total_bytes // target_sample_size + 1
    first_pos = pmod(xxhash64("key"), lit(stride)) + 1
    text_size = octet_length("text").cast("bigint")
    sampled_docs = documents.filter(first_pos <= text_size).withColumn(
        "data", col("text").cast("binary")
    )
    positions = sequence(first_pos, text_size, lit(stride)).cast("array<int>")
    suffixes = transform(positions, lambda pos: substring("data", pos, window))
    sample = np.sort(
        np.array(
            [bytes(row[0]) for row in sampled_docs.select(explode(suffixes)).collect()],
            f"S{window}",
        )
    )
    splitters = np.unique(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    return _SuffixPartitioner(
        splitters, -(-num_partitions // num_ranges), max_segment_length(window) + 1
    )


def _sort_runs(
    batches: Iterator[pa.RecordBatch], hop: Hop, parts: _SuffixPartitioner
) -> Iterator[pa.Table]:
    chunks = (
        chunk
        for batch in slice_text_batches(batches)
        for chunk in _gather_suffixes(batch, parts.width)
    )
    for block in batch_by_size(chunks, SUFFIXES_PER_RUN, lambda chunk: len(chunk[0])):
        suffixes, strings = (
            np.concatenate(columns) for columns in zip(*block, strict=True)
        )
        block.clear()
        order = np.argsort(strings.view(f"S{parts.width}").ravel())
        suffixes = suffixes.take(order)
        strings = strings.take(order, axis=0)
        yield _send_run(suffixes, strings, hop, parts)


def _send_run(
    suffixes: np.ndarray, strings: np.ndarray, hop: Hop, parts: _SuffixPartitioner
) -> pa.Table:
    """Partition a sorted run into front-coded payloads.

    For identical strings, only those from the earliest document are sent to the merge, so frequent strings do not
    skew a partition. The rest are known duplicates and are sent without their string bytes.
    """
    is_duplicate = _is_duplicate(
        suffixes, _common_prefix_lengths(strings, suffixes["depth"])
    )
    duplicates = suffixes.compress(is_duplicate)
    earliest_idx = np.flatnonzero(~is_duplicate)

    def encode_payload(rows: np.ndarray) -> bytes:
        return _front_encode(
            suffixes.take(earliest_idx[rows]), strings.take(earliest_idx[rows], axis=0)
        )

    return hop.send(
        parts.of(strings)[earliest_idx],
        encode_payload,
        duplicates.take(np.lexsort((duplicates["start"], duplicates["key"]))),
    )


def _gather_suffixes(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of selected suffixes, with their bytes as fixed-width rows padded with the terminator byte."""
    texts = TextBuffer(batch["text"], bytes(width))
    keys = batch["key"].to_numpy()
    selected = decode_suffixes(batch["chosen"])
    chunk_size = max(SUFFIXES_PER_RUN // 8, 1)
    for offset in range(0, len(selected[0]), chunk_size):
        rows, starts, depths = (
            column[offset : offset + chunk_size] for column in selected
        )
        suffixes = np.zeros(len(rows), _SUFFIX_DTYPE)
        suffixes["key"], suffixes["start"], suffixes["depth"] = (
            keys[rows],
            starts,
            depths,
        )
        strings = sliding_window_view(texts.data, width)[texts.starts[rows] + starts]
        strings[np.arange(width, dtype=np.uint8) >= suffixes["depth"][:, None]] = (
            _TERMINATOR_BYTE
        )
        yield suffixes, strings


def _common_prefix_lengths(strings: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, including one terminator byte if they are identical."""
    differs = np.ones(strings.shape, bool)
    np.not_equal(strings[1:], strings[:-1], out=differs[1:])
    first_mismatch = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depths + 1,
    )


def _is_duplicate(suffixes: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that also occur in an earlier document. The input must be sorted."""
    string_ids = np.cumsum(lcps <= suffixes["depth"]) - 1
    return suffixes["key"] > group_min(string_ids, suffixes["key"])


def _front_encode(suffixes: np.ndarray, strings: np.ndarray) -> bytes:
    suffixes["shared"] = _common_prefix_lengths(strings, suffixes["depth"])
    positions = np.arange(strings.shape[1], dtype=np.uint8)
    in_tail = (positions >= suffixes["shared"][:, None]) & (
        positions <= suffixes["depth"][:, None]
    )
    return pack(suffixes, strings[in_tail].tobytes())


def _merge_payloads(pieces: list[bytes]) -> tuple[np.ndarray, Iterator[Entry]]:
    """Return the payloads' suffixes in input order and their strings in sorted order, labelled by suffix index."""
    unpacked = [unpack(payload, _SUFFIX_DTYPE) for payload in pieces]
    run_offsets = offsets([len(suffixes) for suffixes, _ in unpacked])[:-1].tolist()
    runs = [
        front_decode(
            suffixes["shared"].tobytes(),
            (suffixes["depth"] + 1).tobytes(),
            tails,
            run_offset,
        )
        for (suffixes, tails), run_offset in zip(unpacked, run_offsets, strict=True)
    ]
    return np.concatenate([suffixes for suffixes, _ in unpacked]), merge_runs(runs)


def _merge_and_send(
    pieces: list[bytes], hop: Hop, parts: _SuffixPartitioner
) -> pa.Table:
    suffixes, merged = _merge_payloads(pieces)
    order = []
    strings = bytearray()
    pad_byte = bytes([_TERMINATOR_BYTE])
    for _, string, index in merged:
        order.append(index)
        strings += string.ljust(parts.width, pad_byte)
    return _send_run(
        suffixes.take(order),
        np.frombuffer(strings, np.uint8).reshape(-1, parts.width),
        hop,
        parts,
    )


def _find_duplicate_spans(pieces: list[bytes], are_repeats: bool) -> pa.Table:
    """Return the byte spans of the duplicate suffixes in one partition."""
    suffixes, merged = _merge_payloads(pieces)
    if not are_repeats:
        packed_entries = np.fromiter(
            (index << 8 | lcp for lcp, _, index in merged), np.int64, len(suffixes)
        )
        suffixes = suffixes.take(packed_entries >> 8)
        suffixes = suffixes.compress(_is_duplicate(suffixes, packed_entries & 0xFF))
    starts = suffixes["start"].copy()
    return pa.table(
        {
            "key": suffixes["key"].copy(),
            "start": starts,
            "end": starts + suffixes["depth"],
        }
    )
