"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import pytest

from rosterflow.llm import decontamination
from rosterflow.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_benchmark_overlap,
)
from tests.llm import plain
from tests.llm.prose import edited, generate_text
from tests.support.tables import collect_dicts, collect_sorted_tuples

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(13))


def benchmark(spark, *items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("filter_bits", [6, 28], ids=["full filter", "sparse filter"])
def test_overlap_matches_brute_force_search(
    spark, documents, corpus, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    passage = generate_text("passage", 60)
    items = [
        *[(2, passage.upper().replace(" ", " - "))] * 2,
        (10, edited(passage, 1, changes=3)),
        (10, generate_text("base", 400)[-200:]),
        (None, generate_text(5, 55, "cc")),
        *enumerate(
            [
                "X",
                "one, TWO",
                "123 456 789",
                "ab " * 14,
                "É é",
                "é é",
                None,
                "",
                "?!",
                generate_text("unseen"),
            ],
            20,
        ),
    ]
    overlap_df = find_benchmark_overlap(
        documents(corpus.items()), benchmark(spark, *items)
    )

    expected = [
        (doc_id, len(plain.letter_words(text)), *plain.find_overlap(text, items))
        for doc_id, text in corpus.items()
    ]
    assert collect_sorted_tuples(overlap_df.drop("contaminated")) == expected
    assert {item for row in expected for item in row[3]} == {
        "2",
        "10",
        "20",
        "21",
        "23",
        "24",
    }


def test_drops_five_percent_overlap_and_ignores_twelve_word_matches(spark, documents):
    rows = [
        (1, BENCHMARK_ITEM + " x" * 247),
        (2, BENCHMARK_ITEM + " x" * 248),
        (3, BENCHMARK_ITEM[3:]),
        (4, None),
        (None, BENCHMARK_ITEM),
        (5, "y"),
        (5, "y"),
        (5, BENCHMARK_ITEM),
    ]
    docs_df = documents(rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, (1, BENCHMARK_ITEM)))

    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [*rows[1:4], *rows[5:7]]
    assert (
        clean_df.columns == docs_df.columns
        and collect_dicts(clean_df)[0]["key"] == "extra"
    )


def test_lower_containment_threshold_tolerates_one_changed_word(spark, documents):
    one_edit_texts = [BENCHMARK_ITEM.replace(f"w{i} ", "other ") for i in range(12)]
    two_edit_text = BENCHMARK_ITEM.replace("w3 ", "other ").replace("w8 ", "other ")
    overlap_df = find_benchmark_overlap(
        documents(enumerate([*one_edit_texts, two_edit_text])),
        benchmark(spark, (1, BENCHMARK_ITEM)),
        OverlapRule(containment=0.7),
    )
    assert collect_sorted_tuples(overlap_df.filter("contaminated"), "doc_id") == [
        (i,) for i in range(12)
    ]


def test_shared_prompt_is_verified_once_per_occurrence(spark, documents, monkeypatch):
    def verify_spy(candidates_df, verify=decontamination._verified):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df)

    prompt = " ".join(f"p{i}" for i in range(30))
    candidate_counts = []
    items = [
        (i, f"{prompt if i % 4 else prompt[:60]} {generate_text(i, 15)}")
        for i in range(200)
    ]
    texts = {
        i: f"{generate_text(-i - 1_000, 20)} {prompt[: 50 + 2 * i]}" for i in range(100)
    } | {100: prompt[30:]}
    monkeypatch.setattr(decontamination, "_verified", verify_spy)

    overlap_df = find_benchmark_overlap(
        documents(texts.items()), benchmark(spark, *items)
    )
    expected = [
        (doc_id, *plain.find_overlap(text, items)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(overlap_df, "doc_id", "hit_words", "items") == expected
    assert {len(row[2]) for row in expected} == {150, 200}
    assert candidate_counts[0] <= 30 * len(texts)


def test_handles_empty_inputs(spark, documents):
    assert collect_sorted_tuples(
        find_benchmark_overlap(documents([(1, BENCHMARK_ITEM)]), benchmark(spark))
    ) == [(1, 13, [], [], False)]
    assert (
        find_benchmark_overlap(
            documents([]), benchmark(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )
