"""Remove byte spans from documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, shiftleft

from rosterflow.llm.texts import (
    TextBuffer,
    binary_column,
    list_column,
    slice_text_batches,
)

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_spans(
    documents: DataFrame, spans: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Remove byte spans ``(key, start, end)``, returning ``(doc_id, n_bytes, removed, kept)`` per keyed document.

    Adjacent or overlapping spans are merged. ``removed`` lists the merged spans of at least ``min_bytes``, and
    ``kept`` holds the remaining bytes. Spans are collected per document, so no row holds more than one document's.
    """
    packed_span = shiftleft(col("start").cast("bigint"), 32) + col("end")
    spans_by_doc = spans.groupBy("key").agg(collect_list(packed_span).alias("spans"))
    docs_with_spans = documents.select("key", "doc_id", "text").join(
        spans_by_doc, "key", "left"
    )
    return docs_with_spans.mapInArrow(
        partial(_remove_spans_from_batches, min_bytes=min_bytes), _RESULT_SCHEMA
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        packed_spans = batch["spans"].flatten().to_numpy()
        doc_offsets = np.repeat(
            texts.starts, batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_spans(
            doc_offsets + (packed_spans >> 32),
            doc_offsets + (packed_spans & 0xFFFFFFFF),
        )
        long_enough = ends - starts >= min_bytes
        starts = starts[long_enough]
        ends = ends[long_enough]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[texts.ends] = False
        doc_idx = texts.owners(starts)
        doc_sizes = texts.ends - texts.starts
        removed_sizes = np.bincount(doc_idx, ends - starts, len(batch)).astype(np.int64)
        relative_bounds = [starts - texts.starts[doc_idx], ends - texts.starts[doc_idx]]
        removed_spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": doc_sizes,
                "removed": list_column(
                    removed_spans, np.bincount(doc_idx, minlength=len(batch))
                ),
                "kept": binary_column(texts.data[keep_mask], doc_sizes - removed_sizes),
            }
        )
