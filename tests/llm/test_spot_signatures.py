"""Tests for spot signatures and matching against a pure-Python reference using sets of word chains."""

from bisect import bisect_right
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rosterflow.llm import spot_matching
from rosterflow.llm.spot_matching import (
    length_partition_bounds,
    cluster_by_spot_signatures,
)
from rosterflow.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatureConfig,
    fingerprint_to_hex,
    jaccard_similarity,
    spot_signatures,
)
from tests.llm import plain
from tests.llm.prose import edited, generate_text
from tests.support.tables import collect_sorted_tuples


@pytest.mark.parametrize(
    "rule",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig("the и", spot_distance=2, chain_length=3),
    ],
)
def test_signature_overlap_matches_word_chain_overlap(documents, corpus, rule):
    texts = corpus | dict(
        enumerate(["the the", "x the", "the x", "the x y of", "The, x-y"], 1_000)
    )
    chains = {
        doc_id: plain.compute_spot_signatures(
            text, rule.anchors.split(), rule.spot_distance, rule.chain_length
        )
        for doc_id, text in texts.items()
    }
    actual = dict(
        collect_sorted_tuples(
            documents(texts.items()), "doc_id", spot_signatures("text", rule)
        )
    )

    assert all(
        actual[doc_id] == sorted(set(actual[doc_id]))
        and len(actual[doc_id]) == len(chains[doc_id])
        for doc_id in texts
    )
    assert all(
        len(set(actual[a]) & set(actual[b])) == len(chains[a] & chains[b])
        for a, b in combinations(texts, 2)
    )


def test_boilerplate_without_common_words_does_not_change_fingerprint(documents):
    article = generate_text(1) + " last words"
    rows = [
        (1, article),
        (2, f"Home | News | Login {article.upper()} Contact | Imprint"),
        (3, None),
        (4, "the end"),
    ]
    [original, with_boilerplate, empty, single_signature] = [
        fingerprint
        for _, fingerprint in collect_sorted_tuples(
            documents(rows), "doc_id", fingerprint_to_hex(spot_signatures("text"))
        )
    ]
    assert (original, empty, len(bytes.fromhex(single_signature))) == (
        with_boilerplate,
        "",
        6,
    )


def test_jaccard_similarity_is_exact_unless_pruned(spark):
    rows = [
        (1, [], []),
        (2, [], [1]),
        (3, [1, 2, 3, 4], [1, 2, 3, 4, 5]),
        (4, [1, 2], [2, 3]),
        (5, [1], [1, 2]),
    ]
    pairs_df = spark.createDataFrame(rows, "no int, a array<bigint>, b array<bigint>")
    set_cols = (col("a"), col("b"))
    actual = collect_sorted_tuples(
        pairs_df,
        "no",
        jaccard_similarity(*set_cols).alias("exact"),
        jaccard_similarity(*set_cols, at_least=0.8).alias("pruned"),
    )
    assert actual == [
        (1, 1, 1),
        (2, 0, None),
        (3, 0.8, 0.8),
        (4, 1 / 3, None),
        (5, 0.5, None),
    ]


@given(st.integers(1, 10**6), st.sampled_from([0.1, 0.5, 0.8, 0.95, 1.0]))
def test_similar_lengths_fall_in_same_or_adjacent_partitions(length, threshold):
    bounds = length_partition_bounds(threshold)
    assert (
        bisect_right(bounds, int(length / threshold)) - bisect_right(bounds, length)
        <= 1
    )


def test_clusters_match_pairwise_reference(documents, corpus):
    base = generate_text("borderline", 100)
    variants = [edited(base, i, changes=i % 9)[: len(base) - 5 * i] for i in range(60)]
    texts = corpus | dict(enumerate(variants, 1_000))
    chains = {
        doc_id: plain.compute_spot_signatures(text, COMMON_WORDS.split())
        for doc_id, text in texts.items()
    }
    expected = plain.components(chains, lambda a, b: plain.jaccard(a, b) >= 0.8)

    actual = collect_sorted_tuples(
        cluster_by_spot_signatures(
            documents([*texts.items(), (1_000, base), (None, base)])
        )
    )
    assert actual == [(None, 1_000), *sorted([*expected.items(), (1_000, 1_000)])]
    assert 3 < len({expected[doc_id] for doc_id in range(1_000, 1_060)}) < 50


@pytest.mark.parametrize("own_signatures", [range(13, 24), range(8, 24)])
def test_shared_template_generates_no_candidate_pairs(
    documents, monkeypatch, own_signatures
):
    def make_chain_text(prefix, count):
        return " ".join(f"the {prefix}x{i} {prefix}y{i}" for i in range(count))

    def candidate_pairs_spy(index, original=spot_matching._unsettled_pairs):
        pair_counts.append(original(index).count())
        return original(index)

    # Two synthetic pages are near-duplicates if together they add at most 25 signatures to the template's 100.
    page_bodies = (
        make_chain_text(f"page{i}", own_signatures[-i % len(own_signatures) - 1])
        for i in range(300)
    )
    texts = {
        doc_id: f"{make_chain_text('template', 100)} {text}"
        for doc_id, text in enumerate(page_bodies)
    }
    pair_counts = []
    chains = {
        doc_id: plain.compute_spot_signatures(text, COMMON_WORDS.split())
        for doc_id, text in texts.items()
    }
    monkeypatch.setattr(spot_matching, "_unsettled_pairs", candidate_pairs_spy)

    actual = dict(
        collect_sorted_tuples(cluster_by_spot_signatures(documents(texts.items())))
    )
    assert actual == plain.components(chains, lambda a, b: plain.jaccard(a, b) >= 0.8)
    assert pair_counts == [0]


def test_empty_input_returns_no_rows(documents):
    assert cluster_by_spot_signatures(documents([])).count() == 0
