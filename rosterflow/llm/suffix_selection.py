"""Select the subset of suffixes that must be sorted to find every substring shared between documents.

Each sliding window of the match length is assigned an *anchor*, a shorter substring determined only by the window's
content (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Consecutive windows with the same anchor form a
*segment*, and windows at a similar offset from the anchor share a longer substring, their *core*. Identical windows
have identical anchors and cores.

- If a segment also occurs in another document, its first suffix, compared over the full segment, covers all its windows.
- Among identical segments, those in the earliest document must also be compared with partially matching segments.
  This requires the suffix of every window whose core occurs in such a segment of another document.
- No other suffix can reveal additional duplicates.

Hashes are only used to select suffixes. Removal is always decided by exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, collect_list, lit, sort_array

from rosterflow.llm.exchange import Hop, exchange, pack, unpack
from rosterflow.llm.texts import TextBuffer, slice_text_batches
from rosterflow.llm.vectors import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    expand_group_indices,
    group_any,
    group_ids,
    group_min,
    hash_short_ranges,
    batch_by_size,
    sliding_min,
)

# Maximum segments a task pre-aggregates at a time before the shuffle.
STRETCHES_PER_BLOCK = 600_000
# Maximum buckets a block is sent to directly. A few dozen segments per bucket is still cheaper than an extra hop.
FAN_OUT = 16_384
# Hot anchor threshold: an anchor with more occurrences than this in a block is forwarded for only one document.
CROWD = 8
# Windows per tile when computing anchors, small enough to pack a position and a hash into one integer.
TILE = 1 << 15
_POSITION_BITS = 16
_NUM_CORE_REGIONS = 4

# ``lead`` is the anchor's offset from the segment start, and ``cores`` holds a one-byte hash of each core.
_SEGMENT_DTYPE = np.dtype(
    {
        "names": [
            "anchor",
            "content",
            "key",
            "start",
            "length",
            "lead",
            "cores",
            "flags",
        ],
        "formats": ["u8", "u8", "i8", "i4", "u1", "u1", f"{_NUM_CORE_REGIONS}u1", "u1"],
    }
)
# Flags for hot anchors: select the whole segment; select all of its windows; the selection is final.
_WHOLE, _WINDOWS, _JUDGED = (np.uint8(1 << bit) for bit in range(3))


def max_segment_length(window: int) -> int:
    """Return the maximum comparison depth of a selected suffix, in bytes."""
    return window + _num_anchor_positions(window) - 1


def select_suffixes(documents: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return ``(key, chosen)`` for keyed documents with candidate duplicates. Decode with :func:`decode_suffixes`."""
    map_fn = partial(_extract_and_send_segments, window=window, buckets=buckets)
    reduce_fn = partial(_select_bucket_suffixes, window=window)
    texts = documents.select("key", "text")
    selected = exchange(
        texts,
        buckets,
        FAN_OUT,
        map_fn,
        _relay_segments,
        reduce_fn,
        "key bigint, code bigint",
    )
    return selected.groupBy("key").agg(sort_array(collect_list("code")).alias("chosen"))


def suffix_count(codes_col: str) -> Column:
    """Count the suffixes encoded in each value of a ``chosen`` column."""
    return aggregate(
        codes_col,
        lit(0).cast("bigint"),
        lambda total, code: total + code.bitwiseAND(0xFF),
    )


def decode_suffixes(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a ``chosen`` column into the row index, start offset and comparison depth of each suffix."""
    codes = encoded.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(encoded)), encoded.value_lengths().fill_null(0).to_numpy()
    )
    code_idx, step = expand_group_indices(codes & 0xFF)
    return rows[code_idx], (codes[code_idx] >> 16) + step, (codes[code_idx] >> 8) & 0xFF


def _encode_suffixes(
    keys: np.ndarray, starts: np.ndarray, depths: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Run-length encode consecutive suffixes as one row per run, dropping empty runs."""
    codes = starts.astype(np.int64) << 16 | depths.astype(np.int64) << 8 | counts
    return pa.table({"key": keys[counts > 0], "code": codes[counts > 0]})


def _num_anchor_positions(window: int) -> int:
    """Return the number of possible anchor start positions in a window. The anchor length is this plus 8 bytes."""
    return (window - 7) // 2


def _windows_per_core(window: int) -> int:
    return -(-_num_anchor_positions(window) // _NUM_CORE_REGIONS)


def _extract_segments(
    batch: pa.RecordBatch, window: int, buckets: int
) -> Iterator[np.ndarray]:
    texts = TextBuffer(batch["text"])
    keys = batch["key"].to_numpy()
    num_positions = _num_anchor_positions(window)
    windows_per_core = _windows_per_core(window)
    is_valid_start = np.ones(len(texts.data), bool)
    tail_doc_idx, offset_from_end = expand_group_indices(
        np.minimum(np.diff(texts.bounds), window)
    )
    is_valid_start[texts.ends[tail_doc_idx] - offset_from_end] = False

    for tile_start in range(0, len(is_valid_start), TILE):
        data = texts.data[tile_start : tile_start + TILE + window]
        window_starts = np.flatnonzero(is_valid_start[tile_start : tile_start + TILE])
        if not len(window_starts):
            continue
        hashes = sliding_uint64(data) * GOLDEN_GAMMA
        packed_hashes = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            len(data), dtype=np.uint64
        )
        min_hash_pos = (
            sliding_min(packed_hashes, 2 * num_positions)[window_starts]
            & ((1 << _POSITION_BITS) - 1)
        ).view(np.int64)
        anchor_starts = np.where(
            min_hash_pos - window_starts < num_positions,
            min_hash_pos,
            min_hash_pos - num_positions,
        )
        first_windows = np.flatnonzero(changes(anchor_starts))
        starts = window_starts[first_windows]
        anchor_starts = anchor_starts[first_windows]
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        doc_idx = texts.owners(tile_start + starts)

        anchor_hashes = hash_short_ranges(
            data, anchor_starts, np.full(len(starts), num_positions + 8)
        )
        core_starts = anchor_starts[:, None] - windows_per_core * np.arange(
            _NUM_CORE_REGIONS
        )
        head_hashes, tail_hashes = (
            hashes.take(core_starts + offset, mode="clip")
            for offset in (0, window - windows_per_core + 1 - 8)
        )
        segments = np.zeros(len(starts), _SEGMENT_DTYPE)
        segments["anchor"] = ((anchor_hashes >> 32) % buckets << 32) | (
            anchor_hashes & 0xFFFFFFFF
        )
        segments["content"] = hash_short_ranges(data, starts, lengths)
        segments["cores"] = (head_hashes * GOLDEN_GAMMA + tail_hashes) >> 56
        segments["key"], segments["start"] = (
            keys[doc_idx],
            tile_start + starts - texts.starts[doc_idx],
        )
        segments["length"], segments["lead"] = lengths, anchor_starts - starts
        yield segments


def _extract_and_send_segments(
    batches: Iterator[pa.RecordBatch], hop: Hop, window: int, buckets: int
) -> Iterator[pa.Table]:
    segment_tiles = (
        tile
        for batch in slice_text_batches(batches)
        for tile in _extract_segments(batch, window, buckets)
    )
    for block in batch_by_size(segment_tiles, STRETCHES_PER_BLOCK):
        yield _send_segments(np.concatenate(block), hop)


def _relay_segments(pieces: list[bytes], hop: Hop) -> pa.Table:
    return _send_segments(_unpack_segments(pieces), hop)


def _unpack_segments(pieces: list[bytes]) -> np.ndarray:
    return np.concatenate([unpack(payload, _SEGMENT_DTYPE)[0] for payload in pieces])


def _send_segments(segments: np.ndarray, hop: Hop) -> pa.Table:
    """Route segments to their anchor's bucket, except for those that can be resolved locally."""
    anchor_ids = group_ids(segments["anchor"])
    hot_anchor_rows = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > CROWD)
    segments["flags"][hot_anchor_rows] = _preaggregate_anchor_flags(
        segments.take(hot_anchor_rows)
    )
    is_resolved = segments["flags"] & _JUDGED > 0
    resolved = segments.compress(is_resolved)
    unresolved = segments.compress(~is_resolved)
    resolved["anchor"] = resolved["content"] = resolved["cores"] = 0
    return hop.send(
        unresolved["anchor"] >> 32, lambda rows: pack(unresolved.take(rows)), resolved
    )


def _preaggregate_anchor_flags(segments: np.ndarray) -> np.ndarray:
    """Compute flags that resolve all but each anchor's earliest document, which carries the aggregated flags."""
    anchor_ids = group_ids(segments["anchor"])
    keys = segments["key"]
    content_hashes = segments["content"]
    was_shared, had_variants = _any_flags_by_anchor(anchor_ids, segments)
    is_shared = was_shared | _group_has_multiple_values(anchor_ids, keys)
    has_variants = had_variants | _group_has_multiple_values(anchor_ids, content_hashes)
    needs_all_windows = (
        is_shared & has_variants & (keys == group_min(group_ids(content_hashes), keys))
    )
    return (
        is_shared * _WHOLE
        | needs_all_windows * _WINDOWS
        | (keys > group_min(anchor_ids, keys)) * _JUDGED
    )


def _any_flags_by_anchor(
    anchor_ids: np.ndarray, segments: np.ndarray
) -> list[np.ndarray]:
    return [
        group_any(anchor_ids, segments["flags"] & flag > 0)
        for flag in (_WHOLE, _WINDOWS)
    ]


def _select_bucket_suffixes(
    pieces: list[bytes], are_judged: bool, window: int
) -> pa.Table:
    segments = _unpack_segments(pieces)
    if are_judged:
        # Assign unique anchor and content values so that selection depends only on each segment's flags.
        segments["anchor"] = segments["content"] = np.arange(len(segments))
    anchor_ids = group_ids(segments["anchor"])
    segments = segments.compress(
        _group_has_multiple_values(anchor_ids, segments["key"])
        | group_any(anchor_ids, segments["flags"] > 0)
    )

    anchor_ids = group_ids(segments["anchor"])
    content_ids = group_ids(segments["content"])
    keys = segments["key"]
    needs_whole_segment, needs_all_windows = _any_flags_by_anchor(anchor_ids, segments)
    selected = [
        _encode_suffixes(
            keys,
            segments["start"],
            segments["length"],
            needs_whole_segment | _group_has_multiple_values(content_ids, keys),
        )
    ]

    is_earliest = keys == group_min(content_ids, keys)
    windows_per_core = _windows_per_core(window)
    for region in range(_NUM_CORE_REGIONS):
        core_ids = group_ids(anchor_ids << 8 | segments["cores"][:, region])
        is_candidate = is_earliest & (
            needs_all_windows
            | (
                _group_has_multiple_values(core_ids, content_ids)
                & _group_has_multiple_values(core_ids, keys)
            )
        )
        last_window = segments["lead"].astype(np.int64) - region * windows_per_core
        first_window = np.maximum(last_window - windows_per_core + 1, 0)
        last_window = np.minimum(last_window, segments["length"] - window)
        selected.append(
            _encode_suffixes(
                keys,
                segments["start"] + first_window,
                np.full(len(keys), window),
                is_candidate * (last_window - first_window + 1),
            )
        )
    return pa.concat_tables(selected)


def _group_has_multiple_values(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one distinct value."""
    representatives = np.empty_like(values)
    representatives[groups] = values
    return group_any(groups, values != representatives[groups])
