"""Text columns as flat byte arrays, for vectorized numpy processing of many documents at once.

Tasks process slices of bounded size. Memory use scales with the slice size or the longest text, whichever is greater.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.vectors import (
    GOLDEN_GAMMA,
    expand_group_indices,
    hash_ranges,
    offsets,
)

SLICE_BYTES = 1 << 19
SLICE_ROWS = 2_048

_SPACE = ord(" ")


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and lowercases ASCII letters."""
    separator_bytes = {_SPACE, *separators}
    return bytes(
        _SPACE if byte in separator_bytes else byte for byte in range(256)
    ).lower()


# Split words on ASCII whitespace or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_SPLIT_TABLE = build_translation_table(b"\t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, "right"
                    )
                )
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive byte ranges of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row element counts."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


class TextBuffer:
    """Texts concatenated into a single byte array, ``data``. Each text is followed by ``separator``."""

    def __init__(self, column: pa.Array, separator: bytes = b" "):
        joined = pc.binary_join_element_wise(column.cast(pa.binary()), b"", separator)
        self.bounds = offsets(pc.binary_length(joined).to_numpy())
        self.data = np.frombuffer(joined.buffers()[2], np.uint8, self.bounds[-1])
        self.starts = self.bounds[:-1]
        self.ends = self.bounds[1:] - len(separator)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. A separator belongs to the preceding text."""
        return np.searchsorted(self.bounds, positions, "right") - 1


class WordBuffer:
    """Words indexed consecutively across texts. ``data`` holds each word followed by a single space."""

    def __init__(self, column: pa.Array, translation_table: bytes):
        texts = TextBuffer(column)
        translated = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = translated != _SPACE
        is_terminator = np.zeros_like(is_word_byte)
        is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
        self.data = translated[is_word_byte | is_terminator]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.bounds = np.searchsorted(np.flatnonzero(is_terminator), texts.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.starts) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts[:-1], self.lengths)

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word. Shingles that cross a text boundary are invalid."""
        combined = self.hashes
        for shift in range(1, size):
            combined = combined * GOLDEN_GAMMA + np.roll(self.hashes, -shift)
        return combined

    def has_room(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Return whether the ``size``-word shingle starting at each word index fits within its text."""
        return start_indices + size <= self.bounds[self.owners[start_indices] + 1]

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the given non-empty word ranges as space-separated strings."""
        lengths = self.starts[end_indices] - 1 - self.starts[start_indices]
        phrase_ids, positions = expand_group_indices(lengths)
        return binary_column(
            self.data[self.starts[start_indices][phrase_ids] + positions], lengths
        ).cast(pa.string())
