"""Deduplicate passages across documents using content-defined chunking.

Chunk boundaries are the local minima of a rolling gear hash. A boundary depends only on the surrounding bytes, so an
insertion changes only the adjacent chunks. Chunks are compared by a 128-bit digest, and the first document that
contains a chunk keeps it.

Runs of matching chunks resolve the interior of long passages. They miss the edges, and a short passage may contain no
complete chunk. Each remaining *window* (a substring of the minimum length to remove) therefore selects a *seed*: its
minimizer, the shorter substring with the lowest gear hash. Identical windows select identical seeds, so only windows
whose seed occurs in at least two documents are duplicate candidates. These are filtered again with longer seeds.
Consecutive windows with the same longer seed form a *segment*, and a segment that also occurs in an earlier document
resolves all its windows at once. The remaining windows are compared individually. That can be the largest shuffle, so
it is split by seed into several passes, and each pass's shuffle files are released before the next begins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    lit,
    pmod,
    struct,
    when,
)

from rosterflow.llm.corpus import with_surrogate_key, get_shuffle_partitions
from rosterflow.llm.spans import remove_spans, merge_spans
from rosterflow.llm.texts import TextBuffer, slice_text_batches
from rosterflow.llm.vectors import (
    GOLDEN_GAMMA,
    changes,
    expand_group_indices,
    group_any,
    group_ids,
    group_min,
    hash_short_ranges,
    batch_by_size,
    mix64,
    sliding_min,
)
from rosterflow.operators.changes import union_all
from rosterflow.operators.ordering import require_positive
from rosterflow.storage.scratch import (
    freeing_shuffle_files,
    materialize,
    materialize_in_buckets,
)

# Maximum number of chunks, seeds or windows in a block that is compared map-side, before the shuffle.
CHUNKS_PER_BLOCK = 500_000
# Maximum number of windows hashed at once.
TILE = 1 << 16
# Number of window comparison passes. More passes lower peak disk usage, but each one rereads the documents.
TURNS = 2

# The hash is 16 bits wide and shifts by one bit per byte, so it depends only on the last 16 bytes.
_GEAR_WINDOW = 16
GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 48).astype(
    np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    A boundary has the lowest hash within ``radius`` bytes on both sides, so chunks average ``2 * radius + 1`` bytes.

    A range longer than ``max_bytes`` with no boundary, as in a text that repeats one word, is split into minimum-size
    chunks aligned to a low hash inside it. Two such ranges therefore match regardless of their length and context.
    Boundaries move back to the start of their character, so every chunk is valid UTF-8.
    """

    radius: int = 20
    max_bytes: int = 100

    def __post_init__(self):
        require_positive(radius=self.radius, max_bytes=self.max_bytes)

    def split(self, column: pa.Array) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
        """Return the text buffer and the start and end byte offsets of its chunks."""
        padding = self.radius + _GEAR_WINDOW
        texts = TextBuffer(column, bytes(padding))
        # Pad before the first text too, so a text's boundaries do not depend on its position in the column.
        hashes = gear_hashes(np.concatenate([np.zeros(padding, np.uint8), texts.data]))[
            _GEAR_WINDOW:
        ]
        rolling_min = sliding_min(hashes, self.radius)
        centre = hashes[self.radius : -self.radius]
        minima = (
            np.flatnonzero(
                (centre < rolling_min[: len(centre)])
                & (centre <= rolling_min[self.radius + 1 :])
            )
            + 1
        )

        boundaries = self._subdivided(
            np.union1d(minima, np.concatenate([texts.bounds, texts.ends])), centre
        )
        while (is_continuation_byte := texts.data[boundaries] & 0xC0 == 0x80).any():
            boundaries -= is_continuation_byte
        starts, ends = boundaries[:-1], boundaries[1:]
        is_chunk = (starts < ends) & (starts < texts.ends[texts.owners(starts)])
        return texts, starts[is_chunk], ends[is_chunk]

    def _subdivided(self, boundaries: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return all boundaries except the last, plus new ones that split oversized ranges."""
        lengths = np.diff(boundaries)
        stride = min(self.radius + 1, self.max_bytes)
        too_long = lengths > self.max_bytes
        offsets = np.arange(self.max_bytes // 2, self.max_bytes)
        first_size = lengths.copy()
        first_size[too_long] = (
            offsets[
                hashes.take(
                    boundaries[:-1][too_long, None] + offsets, mode="clip"
                ).argmin(axis=1)
            ]
            % stride
        )
        range_idx, step = expand_group_indices(1 - (first_size - lengths) // stride)
        return boundaries[range_idx] + np.where(
            step > 0, first_size[range_idx] + (step - 1) * stride, 0
        )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every position, vectorized by recursive doubling."""
    hashes, shift = GEAR_TABLE[data], 1
    while shift < _GEAR_WINDOW:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig(), min_bytes: int = 100
) -> DataFrame:
    """Remove passages that also occur in an earlier document, returning ``(doc_id, n_bytes, removed, text)``.

    A character is removed if it lies in a substring of at least ``min_bytes`` that also occurs in an earlier document,
    so common phrases are preserved. ``removed`` lists the maximal byte spans. ``chunking`` affects only performance,
    not the result.

    Texts are never truncated, and duplicates within a single text are preserved. A null or empty text is returned as
    empty. Among duplicate rows the first keeps its text, and rows with a null id sort last. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    require_positive(min_bytes=min_bytes)
    documents = with_surrogate_key(docs).select("key", "doc_id", "text")
    with freeing_shuffle_files(docs.sparkSession):
        runs = materialize(
            _find_duplicate_runs(documents, chunking, min_bytes), "chunk-runs"
        ).rows
        # Every later step joins the texts by key, so bucket them to shuffle only once.
        documents = materialize_in_buckets(
            documents, "documents", "key", get_shuffle_partitions(documents)
        )
        resolved = runs.withColumn("end", col("end") - min_bytes + 1)
        candidates = _find_candidate_windows(
            documents, resolved, min_bytes, min_bytes // 2
        )
        segments, candidates = _find_duplicate_segments(
            documents, candidates, min_bytes, min_bytes * 7 // 8
        )
        passes = [
            _find_duplicate_windows(
                documents, candidates.filter(col("turn") == i), min_bytes
            )
            for i in range(TURNS)
        ]
        materialized = [
            materialize(pass_df, "repeated-windows").rows for pass_df in passes[:-1]
        ]
    # No pass follows the last one, so it feeds span removal without being materialized.
    deduplicated = remove_spans(
        documents, union_all(runs, segments, *materialized, passes[-1])
    )
    return deduplicated.select(
        "doc_id", "n_bytes", "removed", col("kept").cast("string").alias("text")
    )


def _find_duplicate_runs(
    documents: DataFrame, chunking: ChunkingConfig, min_bytes: int
) -> DataFrame:
    """Return ``(key, start, end)`` for chunk runs of at least ``min_bytes`` that also occur in one earlier text."""
    # Sort for determinism: a retried task builds the same blocks and sends every chunk to the same partition.
    sorted_docs = documents.select("key", "text").sortWithinPartitions("key")
    schema = "digest binary, key bigint, start int, size int, known boolean, source bigint, at int"
    chunks = sorted_docs.mapInArrow(partial(_compare_chunks, chunking=chunking), schema)
    window_spec = _digest_window_spec().orderBy("key", "start")
    with_source = _spread(chunks).select(
        "key",
        "start",
        "size",
        coalesce("source", first("key").over(window_spec)).alias("source"),
        (col("start") - coalesce("at", first("start").over(window_spec))).alias(
            "shift"
        ),
    )
    # These rows compress so well that partitions coalesced by shuffle size would use a lot of memory.
    duplicates = with_source.filter(col("source") < col("key")).repartition(
        get_shuffle_partitions(with_source), "key"
    )
    # Gaps and islands: a chunk's end offset minus the running total of chunk sizes is constant within a run.
    running_size = F.sum("size").over(
        Window.partitionBy("key").orderBy("source", "shift", "start")
    )
    bounds = F.min("start").alias("start"), F.max(_end_offset()).alias("end")
    runs = (
        duplicates.withColumn("skipped", _end_offset() - running_size)
        .groupBy("key", "source", "shift", "skipped")
        .agg(*bounds)
    )
    return runs.filter(col("end") - col("start") >= min_bytes).select(
        "key", "start", "end"
    )


def _find_candidate_windows(
    documents: DataFrame, resolved: DataFrame, width: int, seed_bytes: int
) -> DataFrame:
    """Find windows that start outside the ``resolved`` ranges and share their seed with another document.

    Returns ``(key, start, end)`` ranges of window start offsets.
    """
    schema = (
        "digest bigint, key bigint, start int, size int, known boolean, shared boolean"
    )
    seeds = _with_ranges(documents, resolved).mapInArrow(
        partial(_compare_seeds, width=width, length=seed_bytes), schema
    )
    is_shared = col("shared") | (
        F.min("key").over(_digest_window_spec())
        < F.max("key").over(_digest_window_spec())
    )
    candidates = _spread(seeds).withColumn("shared", is_shared).filter("shared")
    return materialize(
        candidates.select("key", "start", _end_offset()), "suspect-windows"
    ).rows


def _find_duplicate_segments(
    documents: DataFrame, candidates: DataFrame, width: int, seed_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fully duplicated segments of candidate windows, and the remaining candidates.

    Segments are ``(key, start, end)`` spans trimmed to character boundaries. Remaining candidates are
    ``(key, start, end, turn)`` ranges of window start offsets, where ``turn`` is the pass that compares them.
    """
    schema = (
        "digest bigint, key bigint, start int, size int, head int, tail int, content binary, "
        "known boolean, repeat boolean, shared boolean"
    )
    compare = partial(_compare_segments, width=width, length=seed_bytes)
    # Identical segments have identical seeds, so one shuffle serves both comparisons.
    segments = _spread(
        _with_ranges(documents, candidates).mapInArrow(compare, schema)
    ).repartition("digest", "spread")
    is_duplicate = col("repeat") | (
        col("key") > F.min("key").over(_digest_window_spec("content"))
    )
    # A duplicate segment contains no window's first occurrence, so it cannot make another segment a candidate.
    original_key = when(~col("repeat"), col("key"))
    is_shared = F.max("shared").over(_digest_window_spec()) | (
        F.min(original_key).over(_digest_window_spec())
        < F.max(original_key).over(_digest_window_spec())
    )
    matches = (
        segments.withColumn("repeat", is_duplicate)
        .withColumn("shared", is_shared)
        .filter(col("repeat") | col("shared"))
    )
    pass_id = pmod("digest", lit(TURNS)).alias("turn")
    materialized = materialize(
        matches.select(
            "key", "start", _end_offset(), "head", "tail", "repeat", pass_id
        ),
        "strips",
    ).rows

    bounds = {
        "start": col("start") + col("head"),
        "end": col("end") + width - 1 - col("tail"),
    }
    spans = (
        materialized.filter("repeat")
        .withColumns(bounds)
        .filter(col("start") < col("end"))
    )
    return spans.select("key", "start", "end"), materialized.filter(
        ~col("repeat")
    ).select("key", "start", "end", "turn")


def _find_duplicate_windows(
    documents: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return character-aligned ``(key, start, end)`` spans of candidate windows that occur in an earlier document."""
    schema = "digest binary, key bigint, start int, size int, known boolean"
    windows = _with_ranges(documents, candidates).mapInArrow(
        partial(_compare_windows, width=width), schema
    )
    is_duplicate = col("known") | (
        col("key") > F.min("key").over(_digest_window_spec())
    )
    return (
        _spread(windows)
        .withColumn("repeat", is_duplicate)
        .filter("repeat")
        .select("key", "start", _end_offset())
    )


def _spread(pieces: DataFrame) -> DataFrame:
    # Known duplicates need no further comparison, so salt them by document key to avoid skew. The unsalted rows of a
    # hot digest come from only one document per block.
    return pieces.withColumn("spread", when(col("known"), col("key")))


def _digest_window_spec(*extra_cols: str) -> WindowSpec:
    return Window.partitionBy("digest", "spread", *extra_cols)


def _end_offset() -> Column:
    # Rows are shuffled with their size, which compresses better than their end offset.
    return (col("start") + col("size")).alias("end")


def _with_ranges(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    ranges_by_key = ranges.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    return documents.join(ranges_by_key, "key", "left").sortWithinPartitions("key")


def _flag_duplicates_in_blocks(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of rows with its digest group ids and duplicate mask.

    The mask, also appended as ``known``, flags rows whose digest occurs in an earlier document of the same block.
    """
    for block in batch_by_size(pieces, CHUNKS_PER_BLOCK):
        rows = pa.concat_batches(block)
        keys = rows["key"].to_numpy()
        groups = group_ids(rows["digest"])
        is_known = keys > group_min(groups, keys)
        yield rows.append_column("known", pa.array(is_known)), groups, is_known


def _compare_chunks(
    batches: Iterator[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of texts sorted by key.

    For known duplicates, ``source`` and ``at`` are the document key and offset of the first occurrence in the block.
    """
    for chunks, groups, is_known in _flag_duplicates_in_blocks(
        _extract_chunks(batch, chunking) for batch in slice_text_batches(batches)
    ):
        first_seen = chunks.take(
            pa.array(group_min(groups, np.arange(len(chunks))), mask=~is_known)
        )
        yield chunks.append_column("source", first_seen["key"]).append_column(
            "at", first_seen["start"]
        )


def _compare_seeds(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    for seeds, groups, is_known in _flag_duplicates_in_blocks(
        _extract_unresolved_seeds(batches, width, length)
    ):
        yield seeds.append_column("shared", pa.array(group_any(groups, is_known)))


def _compare_segments(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments, flagging per block the duplicates (``repeat``) and seeds ``shared`` by non-duplicates."""
    for segments, groups, is_known in _flag_duplicates_in_blocks(
        _extract_segments(batches, width, length)
    ):
        keys = segments["key"].to_numpy()
        is_duplicate = keys > group_min(group_ids(segments["content"]), keys)
        is_shared = group_any(groups, is_known & ~is_duplicate)
        yield segments.append_column("repeat", pa.array(is_duplicate)).append_column(
            "shared", pa.array(is_shared)
        )


def _compare_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield windows, merging overlapping known duplicates into one row."""
    for windows, _, is_known in _flag_duplicates_in_blocks(
        _extract_windows(batches, width)
    ):
        duplicates = windows.filter(is_known)
        keys, starts, sizes = (
            duplicates[name].to_numpy() for name in ("key", "start", "size")
        )
        ends = starts + sizes
        is_run_start = changes(keys) | (starts > np.roll(ends, 1))
        merged = duplicates.filter(is_run_start)
        sizes = ends[np.roll(is_run_start, -1)] - starts[is_run_start]
        yield merged.set_column(
            merged.schema.get_field_index("size"), "size", pa.array(sizes)
        )
        yield windows.filter(~is_known)


def _extract_chunks(batch: pa.RecordBatch, chunking: ChunkingConfig) -> pa.RecordBatch:
    texts, starts, ends = chunking.split(batch["text"])
    return _build_digest_batch(
        batch, texts, _hash_ranges(texts.data.tobytes(), starts, ends), starts, ends
    )


def _extract_unresolved_seeds(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that start outside ``ranges``, one row per run of consecutive windows with the same seed."""
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        is_long_enough = texts.ends - texts.starts >= width
        is_valid_start = _coverage_mask(
            texts, texts.starts[is_long_enough], texts.ends[is_long_enough] - width + 1
        )
        for starts in _iter_tile_positions(
            is_valid_start & ~_batch_range_mask(batch, texts)
        ):
            digests, first_starts, last_starts = _select_seeds(
                texts, starts, width, length
            )
            yield _build_digest_batch(
                batch, texts, digests, first_starts, last_starts + 1
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that start within ``ranges``, one row per segment.

    ``content`` is the digest of the whole segment. ``head`` and ``tail`` count its leading and trailing bytes that
    belong to partial characters.
    """
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        data = texts.data.tobytes()
        for starts in _iter_tile_positions(_batch_range_mask(batch, texts)):
            digests, first_starts, last_starts = _select_seeds(
                texts, starts, width, length
            )
            ends = last_starts + width
            trimmed_starts, trimmed_ends = _trim_to_char_boundaries(
                texts, first_starts, ends
            )
            yield (
                _build_digest_batch(
                    batch, texts, digests, first_starts, last_starts + 1
                )
                .append_column(
                    "head", pa.array(trimmed_starts - first_starts, pa.int32())
                )
                .append_column("tail", pa.array(ends - trimmed_ends, pa.int32()))
                .append_column("content", _hash_ranges(data, first_starts, ends))
            )


def _select_seeds(
    texts: TextBuffer, starts: np.ndarray, width: int, length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the seed digest and the first and last window start for each run of windows with the same seed."""
    length = min(max(length, _GEAR_WINDOW), width)
    data = texts.data[starts[0] : starts[-1] + width]
    hashes = gear_hashes(data)[length - 1 :].astype(np.int64)
    minimizers = sliding_min(hashes << 32 | np.arange(len(hashes)), width - length + 1)[
        starts - starts[0]
    ]
    is_run_start = changes(minimizers) | changes(starts - np.arange(len(starts)))
    seed_starts = minimizers[is_run_start] & 0xFFFFFFFF
    digests = pa.array(
        hash_short_ranges(data, seed_starts, np.full(len(seed_starts), length)).view(
            np.int64
        )
    )
    return digests, starts[is_run_start], starts[np.roll(is_run_start, -1)]


def _extract_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the full-content digest and character-aligned span of each window that starts within ``ranges``."""
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        data = texts.data.tobytes()
        for starts in _iter_tile_positions(_batch_range_mask(batch, texts)):
            digests = _hash_ranges(data, starts, starts + width)
            starts, ends = _trim_to_char_boundaries(texts, starts, starts + width)
            yield _build_digest_batch(batch, texts, digests, starts, ends).filter(
                starts < ends
            )


def _trim_to_char_boundaries(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim partial UTF-8 characters from both ends of each range."""
    starts, ends = starts.copy(), ends.copy()
    for edges, direction in (starts, 1), (ends, -1):
        while (is_continuation_byte := texts.data[edges] & 0xC0 == 0x80).any():
            edges += direction * is_continuation_byte
    return starts, ends


def _batch_range_mask(batch: pa.RecordBatch, texts: TextBuffer) -> np.ndarray:
    base = np.repeat(
        texts.starts, batch["ranges"].value_lengths().fill_null(0).to_numpy()
    )
    return _coverage_mask(
        texts,
        *(base + edges.to_numpy() for edges in batch["ranges"].flatten().flatten()),
    )


def _coverage_mask(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes covered by any of the ranges."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [len(texts.data)]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _iter_tile_positions(mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the positions set in ``mask`` one tile at a time, skipping empty tiles."""
    return filter(
        len,
        (
            start + np.flatnonzero(mask[start : start + TILE])
            for start in range(0, len(mask), TILE)
        ),
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in bounds], pa.binary()
    )


def _build_digest_batch(
    batch: pa.RecordBatch,
    texts: TextBuffer,
    digests: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    doc_idx = texts.owners(starts)
    return pa.record_batch(
        {
            "digest": digests,
            "key": batch["key"].take(doc_idx),
            "start": (starts - texts.starts[doc_idx]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
        }
    )
