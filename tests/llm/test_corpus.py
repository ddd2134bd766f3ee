"""Tests for document ordering and flattened text buffers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm.corpus import with_surrogate_key
from rosterflow.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    WordBuffer,
    slice_text_batches,
)
from rosterflow.llm.vectors import hash_ranges, hash_short_ranges
from tests.llm import plain
from tests.support.tables import collect_sorted_tuples


def test_heavily_duplicated_rows_get_unique_keys_in_corpus_order(
    documents, tiny_slices
):
    rows = [
        (-5, "z"),
        *[(3, "same")] * 200,
        (2**63 - 1, None),
        *[(None, "no id")] * 100,
    ]
    actual = collect_sorted_tuples(
        with_surrogate_key(documents(rows[::-1])), "key", "doc_id", "text"
    )
    assert actual == [
        (key, doc_id, text or "") for key, (doc_id, text) in enumerate(rows, 1)
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted_tuples(with_surrogate_key(docs_df), "key", "text") == [
        (1, "a\ufffdb")
    ]


@pytest.mark.parametrize(
    ("table", "split"),
    [
        (WHITESPACE_SPLIT_TABLE, plain.blank_words),
        (PUNCTUATION_SPLIT_TABLE, plain.letter_words),
    ],
    ids=["white space", "punctuation"],
)
@given(texts=st.lists(st.text() | st.text("aZ9É_ \t\x1f"), min_size=1, max_size=4))
def test_tokenization_matches_regex_reference(table, split, texts):
    words = WordBuffer(pa.array(texts), table)
    starts = np.arange(len(words.owners))
    actual = list(
        zip(
            words.owners.tolist(),
            words.phrases(starts, starts + 1).to_pylist(),
            strict=True,
        )
    )
    assert actual == [(i, word) for i, text in enumerate(texts) for word in split(text)]


@pytest.mark.parametrize("hash_of", [hash_ranges, hash_short_ranges])
@given(text=st.text("a\0", min_size=1, max_size=30))
def test_range_hashes_are_equal_iff_bytes_are_equal(hash_of, text):
    starts, ends = np.triu_indices(len(text) + 1, 1)
    substrings = [text[start:end] for start, end in zip(starts, ends, strict=True)]
    hashes = hash_of(
        np.frombuffer(text.encode(), np.uint8), starts, ends - starts
    ).tolist()
    assert (
        len(set(substrings))
        == len(set(hashes))
        == len(set(zip(substrings, hashes, strict=True)))
    )


def test_batch_slices_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "", "c" * 9, "d"]})
    assert [
        sub_batch["text"].to_pylist() for sub_batch in slice_text_batches([batch], 4)
    ] == [["aa", "bb", ""], ["c" * 9], ["d"]]
