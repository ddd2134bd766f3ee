"""Tests for SimHash fingerprints and clustering against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import pytest

from rosterflow.llm import simhash
from rosterflow.operators.graphs import connected_components
from tests.llm import plain
from tests.llm.prose import generate_text
from tests.support.tables import collect_dicts, collect_sorted_tuples


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def test_fingerprints_and_clusters_match_reference(documents, corpus, tiny_slices):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in corpus.items()}
    clusters = plain.components(fingerprints, within_hamming_distance(3))
    sizes = Counter(clusters.values())
    assert len(sizes) < len(set(fingerprints.values()))

    actual = [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in collect_sorted_tuples(
            simhash.cluster_by_simhash(documents(corpus.items()))
        )
    ]
    assert actual == [
        (
            doc_id,
            fingerprints[doc_id],
            clusters[doc_id],
            sizes[clusters[doc_id]],
            doc_id == clusters[doc_id],
        )
        for doc_id in corpus
    ]


@pytest.mark.parametrize("bits", [1, 3])
def test_splitting_oversized_buckets_preserves_connectivity(spark, monkeypatch, bits):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 16)
    rng = Random(bits)
    varying_bits = [63, *rng.sample(range(63), 25)]
    similar_hashes = {
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(0, 2 * bits + 1)))
        for _ in range(500)
    }
    fingerprints = {
        value - 2**63: value
        for value in similar_hashes | {rng.getrandbits(64) for _ in range(50)}
    }
    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), bits
    )

    expected = plain.components(fingerprints, within_hamming_distance(bits))
    actual = dict(collect_sorted_tuples(connected_components(edges_df)))
    assert all(expected[a] == expected[b] for a, b in collect_sorted_tuples(edges_df))
    assert (
        51
        < len(set(expected.values()))
        == len({actual.get(value, value) for value in fingerprints})
        < len(fingerprints)
    )


def test_keeps_one_full_row_per_cluster(documents):
    text_a = generate_text(1)
    text_b = generate_text(2)
    docs = documents(
        [
            (None, text_a),
            (4, text_a.upper()),
            (4, text_a.upper()),
            (4, text_b),
            (9, None),
            (8, " "),
            (None, generate_text(3)),
        ]
    )
    deduped_df = simhash.drop_near_duplicates(docs)

    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, generate_text(3)),
        *sorted([(4, text_a.upper()), (4, text_b)]),
        (8, " "),
    ]
    assert (
        deduped_df.columns == docs.columns
        and collect_dicts(deduped_df)[0]["key"] == "extra"
    )


def test_empty_input_returns_no_rows(documents):
    assert simhash.drop_near_duplicates(documents([])).count() == 0
