"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    TextBuffer,
    WordBuffer,
    list_column,
    slice_text_batches,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\r\n",
    "stops": b".?",
    "pauses": b",;:",
    "exclamations": b"!",
    "quotes_and_dashes": b"\"'()-",
    "markup": b"<>[]{}|\\/=_~`^",
    "symbols": b"#$%&*+@",
    "controls": bytes(set(range(32)) - set(b"\t\r\n")),
}
_WORD_FEATURES = (
    "words",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_pairs",
    "repeated_phrases",
)
FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES)

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 5


def with_features(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with a ``features`` array, ordered as in :data:`FEATURES`."""
    schema = (
        df.drop("text").selectExpr("*", "CAST(NULL AS ARRAY<FLOAT>) AS features").schema
    )
    return df.mapInArrow(_extract_features, schema)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = np.column_stack(
            [
                _byte_class_ratios(TextBuffer(batch["text"])),
                *_word_features(batch["text"]),
            ]
        )
        column = list_column(
            features.astype(np.float32).ravel(), np.full(len(batch), len(FEATURES))
        )
        yield batch.drop_columns("text").append_column("features", column)


def _byte_class_ratios(texts: TextBuffer) -> np.ndarray:
    sizes = np.diff(texts.bounds)
    bin_ids = np.repeat(np.arange(len(sizes)) * 256, sizes) + texts.data
    return (
        np.bincount(bin_ids, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BYTE_CLASS_MATRIX
        / sizes[:, None]
    )


def _word_features(column: pa.Array) -> list[np.ndarray]:
    words = WordBuffer(column, WHITESPACE_SPLIT_TABLE)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(column)) / np.maximum(
            words.counts, 1
        )

    def find_ngram_starts(size: int) -> np.ndarray:
        return np.flatnonzero(words.has_room(np.arange(len(words.owners)), size))

    def duplicate_ngram_ratio(size: int) -> np.ndarray:
        starts = find_ngram_starts(size)
        keys = np.sort(
            words.shingle_hashes(size)[starts] << 16
            | words.owners[starts].astype(np.uint64)
        )
        return mean_per_word((keys[1:][keys[1:] == keys[:-1]] & 0xFFFF).astype(np.intp))

    bigram_starts = find_ngram_starts(2)
    return [
        np.log1p(words.counts),
        np.log1p(mean_per_word(words.owners, words.lengths)),
        mean_per_word(words.owners[words.lengths <= _SHORT_WORD_BYTES]),
        mean_per_word(
            words.owners[
                bigram_starts[
                    words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
                ]
            ]
        ),
        duplicate_ngram_ratio(2),
        duplicate_ngram_ratio(_PHRASE_WORDS),
    ]
