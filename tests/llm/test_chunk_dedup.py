"""Tests for content-defined chunking and chunk-level deduplication."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import chunk_dedup
from rosterflow.llm.chunk_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    gear_hashes,
    remove_repeated_chunks,
)
from rosterflow.llm.corpus import with_surrogate_key, get_shuffle_partitions
from tests.llm.prose import generate_text
from tests.support.tables import collect_dicts, collect_sorted_tuples


def split_into_chunks(*texts, chunking=ChunkingConfig()):
    buffer, starts, ends = chunking.split(pa.array(texts, pa.string()))
    chunks_by_text = [[] for _ in texts]
    for text_index, start, end in zip(buffer.owners(starts), starts, ends, strict=True):
        chunks_by_text[text_index].append(buffer.data[start:end].tobytes().decode())
    return chunks_by_text


@given(st.binary(max_size=100))
def test_gear_hashes_match_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.lists(
        st.text(max_size=80) | st.text("aé😀", max_size=80), min_size=1, max_size=4
    )
)
def test_chunking_is_lossless_and_independent_of_adjacent_texts(texts):
    chunking = ChunkingConfig(radius=3, max_bytes=12)
    for text, chunks in zip(
        texts, split_into_chunks(*texts, chunking=chunking), strict=True
    ):
        assert "".join(chunks) == text and [chunks] == split_into_chunks(
            text, chunking=chunking
        )
        assert all(len(chunk.encode()) <= 12 + 3 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2_000)
    before, after = split_into_chunks(text, f"{text[:5_000]}INSERTED{text[5_000:]}")
    assert 35 < len(text) / len(before) < 47
    assert len(set(before) - set(after)) <= 3


@pytest.mark.parametrize("chunks_per_block", [1, 10**6])
def test_dedup_matches_sequential_scan_in_id_order(
    documents, corpus, monkeypatch, chunks_per_block
):
    monkeypatch.setattr(chunk_dedup, "CHUNKS_PER_BLOCK", chunks_per_block)
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(remove_repeated_chunks(documents(corpus.items())))
    }

    seen = set()
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        data, mask = (text or "").encode(), ""
        windows = [data[pos : pos + 100] for pos in range(len(data) - 99)]
        is_duplicate = [window in seen for window in windows]
        for size in (len(character.encode()) for character in text or ""):
            mask += (
                "01"[any(is_duplicate[max(len(mask) + size - 100, 0) : len(mask) + 1])]
                * size
            )
        spans = [match.span() for match in re.finditer("1+", mask)]
        seen.update(windows)
        assert (
            actual[doc_id]["n_bytes"],
            [tuple(span.values()) for span in actual[doc_id]["removed"]],
        ) == (len(data), spans)
        for start, end in reversed(spans):
            data = data[:start] + data[end:]
        assert actual[doc_id]["text"] == data.decode()


def test_removes_entire_passage_only_if_it_meets_min_length(documents):
    passages = {size: generate_text(size)[:size] for size in range(90, 200)}
    # A passage's halves first occur in a document without the full passage, and the bytes around it differ mid-character.
    rows = [(size, f"{text[:80]}|{text[-80:]}") for size, text in passages.items()]
    rows += [(1_000 + size, f"<{text}>") for size, text in passages.items()] + [
        (1_500, f"é{generate_text(0)[:150]}é")
    ]
    rows += [(2_000 + size, f"[{text}]") for size, text in passages.items()] + [
        (2_500, f"©{generate_text(0)[:150]}ê")
    ]

    deduped_df = remove_repeated_chunks(documents(rows)).selectExpr(
        "doc_id", "inline(removed)", "text"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (2_000 + size, 1, size + 1, "[]") for size in range(100, 200)
    ] + [(2_500, 2, 152, "©ê")]


def test_detects_duplicate_fifty_word_passages_without_false_positives(documents):
    texts = [
        f"{generate_text(i)} {generate_text(f'passage {i % 200}', 51)} {generate_text(-i - 1_000)}"
        for i in range(400)
    ]
    deduped_df = remove_repeated_chunks(documents(enumerate(texts)))
    assert collect_sorted_tuples(deduped_df.filter("size(removed) > 0"), "doc_id") == [
        (i,) for i in range(200, 400)
    ]


def test_detects_duplicate_passages_of_one_repeated_word(documents):
    words = "the anti word, ribbon elephant thunderstorm éêoi".split()
    texts = [
        f"{generate_text(i)} {f'{word} ' * 51}{generate_text(-i - 1_000)}"
        for i, word in enumerate(words * 2)
    ]
    deduped_df = remove_repeated_chunks(documents(enumerate(texts)))
    assert collect_sorted_tuples(deduped_df.filter("size(removed) > 0"), "doc_id") == [
        (i,) for i in range(len(words), len(texts))
    ]


def test_windows_are_shuffled_in_multiple_passes_without_missing_duplicates(
    documents, monkeypatch
):
    shuffle_counts = []
    original_spread = chunk_dedup._spread
    monkeypatch.setattr(
        chunk_dedup,
        "_spread",
        lambda df: shuffle_counts.append(df.count()) or original_spread(df),
    )
    passages = [generate_text(i)[:300] for i in range(100)]
    windows_per_passage = 201
    texts = [f"<{text}>" for text in passages] + [f"[{text}]" for text in passages]

    # With chunks longer than the texts, no chunks match, so every window remains a candidate.
    deduped_df = remove_repeated_chunks(
        documents(enumerate(texts)), ChunkingConfig(radius=1_000, max_bytes=1_000)
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(texts[:100] + ["[]"] * 100)
    )
    assert max(shuffle_counts) < 0.7 * len(texts) * windows_per_passage


def test_only_windows_at_duplicate_boundaries_are_compared_individually(
    documents, monkeypatch
):
    shuffle_counts = []
    original_spread = chunk_dedup._spread
    monkeypatch.setattr(
        chunk_dedup,
        "_spread",
        lambda df: shuffle_counts.append(df.count()) or original_spread(df),
    )
    passages = [generate_text(i)[:300] for i in range(100)]
    windows_per_passage = 201
    texts = [f"<{text}>" for text in passages] + [f"[{text}]" for text in passages]

    deduped_df = remove_repeated_chunks(
        documents(enumerate(texts)), ChunkingConfig(radius=1_000, max_bytes=1_000)
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(texts[:100] + ["[]"] * 100)
    )
    assert (
        sum(shuffle_counts[-chunk_dedup.TURNS :])
        < 0.2 * len(texts) * windows_per_passage
    )


@pytest.mark.parametrize("width", [4, 17, 100])
def test_removes_characters_in_duplicate_windows_from_overlapping_excerpts(
    documents, width
):
    # Synthetic data: random substrings of one source string, with characters of one to four bytes.
    rng = random.Random(width)
    source = "".join(rng.choices("ab é€😀", k=3_000))
    starts = [[rng.randrange(len(source)) for _ in range(2)] for _ in range(120)]
    texts = [
        "".join(source[pos : pos + rng.randrange(120)] for pos in pair)
        for pair in starts
    ] + ["", None]

    seen, expected = set(), []
    for text in texts:
        data, deduped_text, offset = (text or "").encode(), "", 0
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        for character in text or "":
            size = len(character.encode())
            deduped_text += character * seen.isdisjoint(
                windows[max(offset + size - width, 0) : offset + 1]
            )
            offset += size
        expected.append(deduped_text)
        seen.update(windows)

    # With chunks longer than the texts, chunk matching resolves nothing, so strip and window matching do all the work.
    deduped_df = remove_repeated_chunks(
        documents(enumerate(texts)),
        ChunkingConfig(radius=1_000, max_bytes=1_000),
        width,
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_dedup_reads_texts_with_bucketed_scans(spark, documents, capsys):
    tables_before = spark.catalog.listTables()
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deduped_df = remove_repeated_chunks(
            documents(
                [(1, generate_text(1)), (2, generate_text(1)), (3, None), (4, "")]
            )
        )
        deduped_df.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)

    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FileScan" in line and "text#" in line
    ]
    assert scans and all("Bucketed: true" in scan for scan in scans)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, generate_text(1)),
        (2, ""),
        (3, ""),
        (4, ""),
    ]
    assert spark.catalog.listTables() == tables_before


def test_chunk_shuffle_has_no_redundant_position_columns(documents, capsys):
    chunk_dedup._find_duplicate_runs(
        with_surrogate_key(documents([(1, generate_text(1))])), ChunkingConfig(), 100
    ).explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert [set(re.findall(r"(\w+)#", columns)) for columns in exchanges] == [
        {"digest", "spread", "key", "start", "size", "source", "at"},
        {"key", "start", "size", "source", "shift"},
    ]


def test_duplicate_runs_use_all_shuffle_partitions(documents):
    runs_df = chunk_dedup._find_duplicate_runs(
        with_surrogate_key(documents([(1, generate_text(1)), (2, generate_text(1))])),
        ChunkingConfig(),
        100,
    )
    assert runs_df.rdd.getNumPartitions() == get_shuffle_partitions(runs_df)
    assert collect_sorted_tuples(runs_df) == [(2, 0, len(generate_text(1).encode()))]


def test_keeps_first_occurrence_with_duplicate_rows_and_null_ids(documents):
    text = generate_text(1)
    deduped_df = remove_repeated_chunks(
        documents([(None, text), (7, text), (7, text), (7, None)])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, ""),
        (7, ""),
        (7, ""),
        (7, text),
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_chunks(documents([])).count() == 0
