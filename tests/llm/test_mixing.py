"""Tests for source mixing with weighted fair queueing."""

from collections import Counter

import pytest

from rosterflow.llm.mixing import assign_round_robin_weights, mix_sources
from tests.llm import plain
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text
from tests.support.tables import collect_dicts, collect_sorted_tuples

SOURCES = ["B", "a", "hot", "hot", "hot", "é", "😀", "￿", None]
ROWS = [
    (i, generate_text(i, 1 + i % 17), SOURCES[i % len(SOURCES)]) for i in range(450)
]
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "é": 5, "￿": 2, "😀": 1, None: 5}


def create_weights_df(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight int")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(documents):
    assert (
        dict(
            collect_sorted_tuples(
                assign_round_robin_weights(documents(ROWS, "source"), (5, 2, 1))
            )
        )
        == WEIGHTS
    )


def test_mix_tracks_capped_targets_in_every_prefix_regardless_of_partitioning(
    spark, documents, request
):
    docs_df = documents(ROWS, "source")
    weights_df = create_weights_df(spark, *WEIGHTS.items())
    mix = mix_sources(docs_df, weights_df, budget_share=1.5, max_epochs=2)

    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(plain.blank_words(text))
    budget = 1.5 * sizes.total()
    targets = plain.compute_water_filling_targets(sizes, WEIGHTS, budget, 2)
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    assert dict(collect_sorted_tuples(mix.shares, "source", "target")) == pytest.approx(
        targets
    )

    schedule = sorted(collect_dicts(mix.schedule), key=lambda row: row["place"])
    scheduled_words = Counter()
    assert [row["place"] for row in schedule] == list(range(1, len(schedule) + 1))
    for row in schedule:
        scheduled_words[row["source"]] += row["size"]
        assert row["finish"] == pytest.approx(
            scheduled_words[row["source"]] / targets[row["source"]]
        )
        assert all(
            -1e-6
            < row["finish"] * targets[source] - scheduled_words[source]
            < 17 + 1e-6
            for source in ("hot", "😀")
        )
    assert budget - 17 < scheduled_words.total() <= budget
    assert all(abs(scheduled_words[source] - targets[source]) <= 17 for source in sizes)

    copies = Counter(row["doc_id"] for row in schedule)
    assert set(copies.values()) == {1, 2}
    assert collect_sorted_tuples(mix.shares, "doc_id", "copies") == [
        (doc_id, copies[doc_id]) for doc_id in range(len(ROWS))
    ]
    assert (
        mix.rows.columns == docs_df.columns
        and Counter(row["doc_id"] for row in collect_dicts(mix.rows)) == copies
    )

    request.getfixturevalue("tiny_slices")
    repartitioned_mix = mix_sources(
        documents(ROWS[::-1], "source").repartition(5),
        weights_df,
        budget_share=1.5,
        max_epochs=2,
    )
    assert collect_sorted_tuples(repartitioned_mix.schedule) == collect_sorted_tuples(
        mix.schedule
    )


def test_handles_edge_case_rows_and_weights(spark, documents):
    edge_case_rows = [
        (doc_id, text, "odd")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    duplicate_rows = [(50, "a b", "twice"), (50, "a b", "twice"), (None, "c", "twice")]
    unscheduled_rows = [
        (60, "d", "unweighted"),
        (61, "e", "zero"),
        (62, None, "wordless"),
    ]
    weights_df = create_weights_df(
        spark,
        ("odd", 1),
        ("twice", 1),
        ("twice", 2),
        ("zero", 0),
        ("wordless", 1),
        ("absent", None),
    )
    mix = mix_sources(
        documents([*edge_case_rows, *duplicate_rows, *unscheduled_rows], "source"),
        weights_df,
        budget_share=9,
        max_epochs=3,
    )

    expected = [
        (doc_id, len(plain.blank_words(text)), 3)
        for doc_id, text, _ in [duplicate_rows[2], *edge_case_rows, *duplicate_rows[:2]]
    ]
    assert collect_sorted_tuples(mix.shares, "doc_id", "size", "copies") == [
        *expected,
        (60, 1, 0),
        (61, 1, 0),
        (62, 0, 0),
    ]


def test_finish_time_ties_are_broken_by_source(spark, documents):
    docs_df = documents([(1, "a b", "y"), (2, "c d", "x")], "source")
    mix = mix_sources(
        docs_df, create_weights_df(spark, ("x", 1), ("y", 1)), budget_share=0.5
    )
    assert collect_sorted_tuples(mix.schedule, "place", "source") == [(1, "x")]


def test_empty_input_returns_empty_mix(documents):
    docs_df = documents([], "source")
    assert [
        df.count()
        for df in mix_sources(docs_df, assign_round_robin_weights(docs_df, [1]))
    ] == [0, 0, 0]
