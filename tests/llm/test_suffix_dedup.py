"""Tests for the loser tree merge, and for substring deduplication against a sliding-window reference."""

from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import suffix_dedup, suffix_selection
from rosterflow.llm.string_merge import front_decode, merge_runs
from rosterflow.llm.suffix_dedup import remove_repeated_strings
from tests.llm import plain
from tests.llm.prose import generate_text
from tests.support.tables import collect_sorted_tuples


def compute_lcp_array(strings):
    return [
        len(commonprefix(pair)) for pair in zip([b"", *strings], strings, strict=False)
    ]


def front_coded(strings):
    lcp_array = compute_lcp_array(strings)
    suffixes = b"".join(
        string[lcp:] for string, lcp in zip(strings, lcp_array, strict=True)
    )
    return front_decode(lcp_array, list(map(len, strings)), suffixes)


@given(
    st.lists(
        st.lists(
            st.text("ab", max_size=5).map(lambda text: text.encode() + b"\xff")
        ).map(sorted),
        max_size=9,
    )
)
def test_merge_returns_sorted_strings_with_lcp_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    assert [entry[:2] for entry in merge_runs(list(map(front_coded, runs)))] == list(
        zip(compute_lcp_array(expected), expected, strict=True)
    )


def test_merge_does_not_reread_common_prefix():
    read_offsets = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            read_offsets.append(getattr(index, "start", index))
            return super().__getitem__(index)

    runs = [
        [b"p" * 40 + b"%03d\xff" % i for i in range(start, 800, 8)]
        for start in range(8)
    ]
    merged = merge_runs(
        [
            (
                (lcp, ReadTrackingBytes(string), None)
                for lcp, string, _ in front_coded(run)
            )
            for run in runs
        ]
    )
    next(merged)
    read_offsets.clear()
    assert len(list(merged)) == 799 and min(read_offsets) >= 40


def assert_matches_reference(documents, corpus, width):
    actual = collect_sorted_tuples(
        remove_repeated_strings(documents(list(corpus.items())[::-1]), width)
    )
    expected = plain.remove_repeated_substrings(corpus.values(), width)
    assert [row[:2] for row in actual] == [
        (doc_id, len((text or "").encode())) for doc_id, text in corpus.items()
    ]
    assert [
        ([tuple(span.values()) for span in spans], deduped)
        for _, _, spans, deduped in actual
    ] == expected


def test_dedup_matches_reference(documents, corpus):
    assert_matches_reference(documents, corpus, 50)


@pytest.mark.parametrize(
    ("width", "crowd", "fan_out"),
    [(16, 8, 5), (50, 1, 3), (50, 10**6, 99), (160, 2, 99)],
)
def test_dedup_matches_reference_across_partitioning_settings(
    documents, monkeypatch, width, crowd, fan_out
):
    monkeypatch.setattr(suffix_selection, "FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_selection, "CROWD", crowd)
    monkeypatch.setattr(suffix_selection, "TILE", 700)
    monkeypatch.setattr(suffix_selection, "STRETCHES_PER_BLOCK", 200)
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_RUN", 900)
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 5)
    rng = Random(width)
    texts = ["".join(Random(1).choices("ab\0é", k=600))]
    for _ in range(80):
        fragments = (
            rng.choice(texts)[rng.randrange(300) :][
                : rng.randint(width // 2, 2 * width)
            ]
            for _ in range(6)
        )
        texts.append(
            "".join(
                fragment + "".join(rng.choices("ab\0é", k=rng.randrange(40)))
                for fragment in fragments
            )
        )
    assert_matches_reference(documents, dict(enumerate(texts)), width)


def test_suffix_array_partition_count_grows_with_duplication(documents, monkeypatch):
    def exchange_spy(df, num_partitions, *steps, original=suffix_dedup.exchange):
        partition_counts.append(num_partitions)
        return original(df, num_partitions, *steps)

    partition_counts = []
    monkeypatch.setattr(suffix_dedup, "exchange", exchange_spy)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_PART", 100)
    for num_distinct in (40, 20):
        assert_matches_reference(
            documents, {i: generate_text(i % num_distinct, 400) for i in range(40)}, 50
        )
    assert partition_counts[1] > 2 * partition_counts[0]


def test_removes_only_repeats_of_at_least_50_bytes(documents):
    text = generate_text(1)
    deduped_df = remove_repeated_strings(
        documents(
            [
                (1, text),
                (2, f"<{text[9:59]}>"),
                (3, f"[{text[9:58]}]"),
                (4, text[58:99]),
            ]
        )
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept")[1:] == [
        (2, b"<>"),
        (3, f"[{text[9:58]}]".encode()),
        (4, text[58:99].encode()),
    ]


def test_keeps_first_occurrence_with_duplicate_rows_and_null_ids(documents):
    text = generate_text(1) * 2
    deduped_df = remove_repeated_strings(
        documents([(None, text), (7, text), (7, text), (7, None)])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (None, b""),
        (7, b""),
        (7, b""),
        (7, text.encode()),
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_strings(documents([])).count() == 0
