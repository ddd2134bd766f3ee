"""Tests for token files: lossless round trips and random access to sequences."""

import os
import pickle
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterflow.llm import encoding
from rosterflow.llm.token_files import (
    TokenFile,
    TokenFormat,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tests.support.tables import collect_dicts, collect_sorted_tuples

# Synthetic inputs designed to expose tokenization that depends on context across whitespace.
EDGE_CASE_TEXTS = [
    "it 's I'll ΟΔΟΣ",
    "a \u0301b\x0b\x1cc\xa0d\x85e",
    "x<|endoftext|> <|ENDOFTEXT|>y",
    "# #a #",
]
TEXT_FRAGMENTS = [
    *"JIjas'.,=!1 \n\x0b\x1c\0é",
    "ll",
    "\u030c",
    "\u0307",
    "\u0338",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_token_files(spark, directory):
    rows = collect_sorted_tuples(
        read_token_documents(spark, str(directory)), "start", "doc_id", "ids"
    )
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


def encode_documents(rows, layout):
    tokenizer = Tokenizer.from_file(layout.tokenizer_file)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, layout.end_id]
        for _, text in rows
    ]
    return list(
        zip(
            accumulate(map(len, ids), initial=0),
            (doc_id for doc_id, _ in rows),
            ids,
            strict=False,
        )
    )


@pytest.mark.parametrize(
    ("name", "options"),
    [
        (
            "word_bpe_49k.json",
            {
                "end_id": 2,
                "by_word": True,
                "sequence_length": 16,
                "sequences_per_batch": 4,
            },
        ),
        ("byte_bpe_50k.json", {"end_id": 70_000}),
    ],
)
def test_round_trip(spark, documents, corpus, tmp_path, monkeypatch, name, options):
    monkeypatch.setattr(encoding, "MAX_KNOWN_WORDS", 300)
    rows = [*corpus.items(), *enumerate(EDGE_CASE_TEXTS, 1_000)]
    layout = TokenFormat(tokenizer_file(name), **options)
    output_dir = tmp_path / "with space"
    write_token_files(documents(rows[::-1]), str(output_dir), layout)
    assert read_token_files(spark, output_dir) == encode_documents(rows, layout)


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(Path(tokenizer_file()).read_text())


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_by_word_encoding_matches_full_text_encoding(encoder, texts):
    assert (
        encoder.by_word(pa.array(texts)).to_pylist()
        == encoder.whole(pa.array(texts)).to_pylist()
    )


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer(documents, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            documents([]),
            str(tmp_path),
            TokenFormat(tokenizer_file("byte_bpe_50k.json"), 2, by_word=True),
        )


def test_sequences_support_zero_copy_random_access_across_files(
    spark, documents, corpus, tmp_path
):
    layout = TokenFormat(
        tokenizer_file(),
        2,
        by_word=True,
        sequence_length=64,
        sequences_per_batch=8,
        pad_id=9,
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        index = collect_dicts(
            write_token_files(documents(corpus.items()), str(tmp_path), layout).orderBy(
                "first_token"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (tmp_path / "part-000000-lost.arrow").write_text(
        "made up: what a lost executor leaves behind"
    )

    tokens, num_sequences = [], 0
    for entry in index:
        token_file = TokenFile(str(tmp_path / entry["file"]))
        assert (
            entry["first_token"],
            entry["first_sequence"],
            entry["n_sequences"],
        ) == (len(tokens), num_sequences, len(token_file))
        for ids, mask in reversed(
            [token_file[i] for i in reversed(range(len(token_file)))]
        ):
            non_padding = mask.to_numpy(zero_copy_only=False)
            assert (
                ids.shape == non_padding.shape == (64,)
                and not ids.flags.owndata
                and set(ids[~non_padding]) <= {9}
            )
            tokens += ids[non_padding].tolist()
        num_sequences += len(token_file)

    expected = encode_documents(corpus.items(), layout)
    assert len(index) > 3 and tokens == [
        token for _, _, ids in expected for token in ids
    ]
    assert read_token_files(spark, tmp_path) == expected

    dataset = pickle.loads(pickle.dumps(TokenSequences(str(tmp_path))))
    assert len(dataset) == num_sequences and not dataset[-1][0].flags.owndata
    assert [
        token
        for ids, mask in dataset
        for token in ids[mask.to_numpy(zero_copy_only=False)]
    ] == tokens


def test_preserves_duplicate_rows_and_writes_null_ids_last(spark, documents, tmp_path):
    rows = [(1, None), (2, "a b"), (2, "a b"), (None, "c")]
    layout = TokenFormat(tokenizer_file(), 2, True, 3, 1)
    write_token_files(documents(rows[::-1]), str(tmp_path), layout)
    assert read_token_files(spark, tmp_path) == encode_documents(rows, layout)


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(
    spark, documents, tmp_path
):
    layout = TokenFormat(tokenizer_file(), 2)
    assert write_token_files(documents([]), str(tmp_path), layout).count() == 0
    assert (
        read_token_files(spark, tmp_path) == list(TokenSequences(str(tmp_path))) == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents([(1, "a")]), str(tmp_path), layout)
