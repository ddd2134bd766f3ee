"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

A window of a benchmark item is represented as the set of its word shingles, each with its offset. A document span of
the same length matches if it contains enough of them. Any match must contain at least one of the window's rarest few
shingles, its *prefix*, so only those are joined with the documents. Candidates that pass the length and position
filters are then verified word by word, so a hash alone never decides a match.

Texts are never shuffled. The scanning tasks prefilter shingles with a Bloom filter of bounded size.

Benchmarks often prepend the same prompt to thousands of items, so windows are deduplicated across items before the
search. Windows that occur in exactly the same items form a *family*, whose items are looked up once per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    when,
    xxhash64,
)

from rosterflow.llm.corpus import with_surrogate_key, sanitize_text
from rosterflow.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WordBuffer,
    list_column,
    slice_text_batches,
)
from rosterflow.llm.vectors import expand_group_indices
from rosterflow.operators.ordering import require_positive, top_per_key
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import MaterializedTable, materialize

# The Bloom filter has 2**8 bits per shingle, capped at 2**28 (32 MB). False positives only add rows to the join input.
_FILTER_BITS_PER_SHINGLE = 8
MAX_FILTER_BITS = 28
_PROBES_PER_BATCH = 10_000

_PROBE_SCHEMA = "key bigint, doc_id bigint, n_words bigint, shingle bigint, place bigint, before bigint, context string"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds that define contamination.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches where a
    document has at least the ``containment`` fraction of its shingles at the same offsets; 1 requires identical words.
    A document is contaminated if matches cover at least ``percent`` of its words, and at least one word.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    percent: float = 5

    def __post_init__(self):
        require_positive(
            window_words=self.window_words, shingle_words=self.shingle_words
        )
        if not 0 < self.containment <= 1:
            raise ValueError(
                f"containment must be above 0 and at most 1, not {self.containment}"
            )


class _BenchmarkWindows(NamedTuple):
    """A benchmark's distinct windows with one row per shingle, and their ``(family, item_id)`` mapping."""

    elements: MaterializedTable
    holders: DataFrame


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_words, items, contaminated)`` per document, given items ``(item_id, text)``.

    Words are split on non-alphanumeric ASCII characters, and A to Z are lowercased. ``hit_words`` lists the zero-based
    positions of the words inside any match. ``items`` lists the ids of the matched items as sorted strings.

    Null and empty texts have no words and match nothing, and long texts are never truncated. An item with a null id
    contributes to ``hit_words`` but not to ``items``. Duplicate items and overlapping matches count once. Duplicate
    documents and those with a null id each get their own row. Other columns are ignored regardless of their names.
    Empty input produces empty output, and an empty benchmark leaves every document uncontaminated.
    """
    windows = _build_distinct_windows(benchmark, rule)
    word_counts, hits = _find_window_matches(
        with_surrogate_key(docs), windows.elements, rule
    )
    families = hits.select("key", explode("families").alias("family"))
    matched_items = lookup(
        families,
        materialize(windows.holders, "benchmark-families").rows,
        ["family"],
        "inner",
    )
    items = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    joined = word_counts.join(hits.drop("n_words"), "key", "left").join(
        items, "key", "left"
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "items")
    )
    return joined.select(
        "doc_id",
        "n_words",
        *array_cols,
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlap` flags as contaminated, preserving all input columns."""
    documents = with_surrogate_key(docs)
    _, hits = _find_window_matches(
        documents, _build_distinct_windows(benchmark, rule).elements, rule
    )
    contaminated = materialize(
        hits.filter("contaminated").select("key"), "contaminated"
    ).rows
    return documents.join(contaminated, "key", "left_anti").select("row.*")


def _build_distinct_windows(
    benchmark: DataFrame, rule: OverlapRule
) -> _BenchmarkWindows:
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    schema = (
        "item_id string, window string, width int, size int, shingles array<bigint>"
    )
    item_windows = items.mapInArrow(
        partial(_extract_windows, rule=rule), schema
    ).distinct()
    # A 128-bit digest of the set of item ids, computed without collecting them into a list.
    family = array(
        *(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    ).alias("family")
    windows = item_windows.groupBy("window", "width", "size", "shingles").agg(family)
    exploded = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    window_shingles = materialize(
        exploded, "benchmark-shingles", sizes=collect_set("size")
    )
    representatives = window_shingles.rows.groupBy("family").agg(
        F.min("window").alias("window")
    )
    return _BenchmarkWindows(
        window_shingles,
        lookup(item_windows, representatives, ["window"], "inner").select(
            "family", "item_id"
        ),
    )


def _find_window_matches(
    documents: DataFrame, window_shingles: MaterializedTable, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every document, and ``(hit_words, families, contaminated)`` for those with a match."""
    sizes = sorted(window_shingles.metrics["sizes"])
    prefixes = materialize(
        _select_prefix_shingles(documents, window_shingles, sizes, rule),
        "benchmark-prefixes",
    )
    probe_fn = partial(
        _generate_probes, wanted=_build_bloom_filter(prefixes), sizes=sizes, rule=rule
    )
    probes = materialize(
        documents.select("key", "doc_id", "text").mapInArrow(probe_fn, _PROBE_SCHEMA),
        "probes",
    ).rows
    candidates = lookup(
        probes.filter(col("shingle").isNotNull()), prefixes.rows, ["shingle"], "inner"
    )

    positions = sequence("start", col("start") + col("width") - 1)
    hit_words = sort_array(array_distinct(flatten(collect_set(positions)))).alias(
        "hit_words"
    )
    hits = (
        _verified(candidates)
        .groupBy("key", "n_words")
        .agg(hit_words, collect_set("family").alias("families"))
    )
    is_contaminated = 100 * F.size("hit_words").cast("bigint") >= rule.percent * col(
        "n_words"
    )
    word_counts = probes.filter(col("shingle").isNull()).select(
        "key", "doc_id", "n_words"
    )
    return (
        word_counts,
        materialize(
            hits.withColumn("contaminated", is_contaminated), "benchmark-hits"
        ).rows,
    )


def _select_prefix_shingles(
    documents: DataFrame,
    window_shingles: MaterializedTable,
    sizes: list[int],
    rule: OverlapRule,
) -> DataFrame:
    """Select each window's rarest shingles across corpus and benchmark, one more than a match is allowed to miss."""
    count_fn = partial(
        _count_shingles, wanted=_build_bloom_filter(window_shingles), sizes=sizes
    )
    corpus_counts = documents.select("text").mapInArrow(
        count_fn, "shingle bigint, uses bigint"
    )
    all_counts = corpus_counts.union(window_shingles.rows.select("shingle", lit(1)))
    frequencies = all_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    with_frequency = lookup(window_shingles.rows, frequencies, ["shingle"], "inner")
    ranked = top_per_key(
        with_frequency,
        ["window"],
        ["uses", "shingle", "offset"],
        rule.window_words,
        "rank",
    )
    total = col("width") - col("size") + 1
    min_overlap = greatest(ceil(F.round(rule.containment * total, 9)), lit(1))
    return (
        ranked.withColumn("needed", min_overlap)
        .filter(col("rank") <= total - min_overlap + 1)
        .drop("uses", "rank")
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the matches with their start positions."""
    width = col("width")
    size = col("size")
    start = col("place") - col("offset")
    in_bounds = candidates.filter(
        (col("n_words") >= width) & start.between(0, col("n_words") - width)
    )
    aligned = in_bounds.withColumns(
        {
            "start": start,
            "seen": F.slice(
                split("context", " "),
                (col("before") - col("offset") + 1).cast("int"),
                width,
            ),
            "sought": split("window", " "),
        }
    )
    overlap = F.filter(
        sequence(lit(1), width - size + 1),
        lambda pos: F.slice("seen", pos, size) == F.slice("sought", pos, size),
    )
    return aligned.filter(when(start >= 0, F.size(overlap)) >= col("needed"))


def _extract_windows(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 1 << 16):
        words = WordBuffer(batch["text"], PUNCTUATION_SPLIT_TABLE)
        widths = np.minimum(words.counts, rule.window_words)
        sizes = np.minimum(widths, rule.shingle_words)
        for size in set(sizes.tolist()) - {0}:
            item_idx, window_offset = expand_group_indices(
                np.where(sizes == size, words.counts - widths + 1, 0)
            )
            starts = words.bounds[item_idx] + window_offset
            shingle_counts = widths[item_idx] - size + 1
            window_idx, shingle_offset = expand_group_indices(shingle_counts)
            hashes = words.shingle_hashes(size).view(np.int64)[
                starts[window_idx] + shingle_offset
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "window": words.phrases(starts, starts + widths[item_idx]),
                    "width": widths[item_idx].astype(np.int32),
                    "size": np.full(len(item_idx), size, np.int32),
                    "shingles": list_column(hashes, shingle_counts),
                }
            )


def _build_bloom_filter(shingles: MaterializedTable) -> Broadcast:
    """Build and broadcast a Bloom filter in which each 32-bit half of a ``shingle`` hash sets one bit.

    The filter's 64-bit words are aggregated on the executors.
    """
    index_bits = min(
        shingles.size.bit_length() + _FILTER_BITS_PER_SHINGLE, MAX_FILTER_BITS
    )
    hash_halves = (
        shiftrightunsigned("shingle", shift)
        .bitwiseAND((1 << index_bits) - 1)
        .cast("int")
        for shift in (0, 32)
    )
    bit_positions = shingles.rows.select(explode(array(*hash_halves)).alias("bit"))
    set_bits = (
        bit_positions.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (index_bits - 6), "<i8")
    bitmap[set_bits[0].to_numpy()] = set_bits[1].to_numpy()
    return shingles.rows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _filter_shingles(
    words: WordBuffer, size: int, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and hashes of the shingles that pass the Bloom filter ``wanted``."""
    hashes = words.shingle_hashes(size).view(np.int64)
    starts = np.arange(len(hashes))
    for shift in (0, 32):
        bit = (hashes[starts] >> shift) & (8 * len(wanted) - 1)
        starts = starts[(wanted[bit >> 3] >> (bit & 7)) & 1 == 1]
    starts = starts[words.has_room(starts, size)]
    return starts, hashes[starts]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBuffer(batch["text"], PUNCTUATION_SPLIT_TABLE)
        for size in sizes:
            shingles, counts = np.unique(
                _filter_shingles(words, size, wanted.value)[1], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "uses": counts})


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    wanted: Broadcast,
    sizes: list[int],
    rule: OverlapRule,
) -> Iterator[pa.RecordBatch]:
    """Yield one row with a null shingle per document, and one per candidate prefix shingle with its context words."""
    for batch in slice_text_batches(batches):
        words = WordBuffer(batch["text"], PUNCTUATION_SPLIT_TABLE)
        doc_cols = {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_words": pa.array(words.counts),
        }
        null_cols = dict.fromkeys(
            ("shingle", "place", "before"), pa.nulls(len(batch), pa.int64())
        )
        yield pa.record_batch(
            doc_cols | null_cols | {"context": pa.nulls(len(batch), pa.string())}
        )

        for size in sizes:
            all_starts, hashes = _filter_shingles(words, size, wanted.value)
            radius = rule.window_words - size if size == rule.shingle_words else 0
            for offset in range(0, len(hashes), _PROBES_PER_BATCH):
                starts = all_starts[offset : offset + _PROBES_PER_BATCH]
                doc_idx = words.owners[starts]
                context_starts = np.maximum(starts - radius, words.bounds[doc_idx])
                probes = {
                    "shingle": hashes[offset : offset + _PROBES_PER_BATCH],
                    "place": starts - words.bounds[doc_idx],
                    "before": starts - context_starts,
                    "context": words.phrases(
                        context_starts,
                        np.minimum(starts + size + radius, words.bounds[doc_idx + 1]),
                    ),
                }
                yield pa.record_batch(
                    {name: column.take(doc_idx) for name, column in doc_cols.items()}
                    | probes
                )
