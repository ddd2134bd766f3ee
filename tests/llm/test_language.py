"""Tests for language identification: exact code lengths and accuracy on held-out texts."""

import pytest

from rosterflow.llm import language
from rosterflow.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm import plain
from tests.llm.prose import LANGUAGES, EDGE_CASE_TEXTS, generate_text
from tests.support.tables import collect_dicts, collect_sorted_tuples


def make_labelled_rows(doc_ids, num_words):
    return [
        (doc_id, generate_text(doc_id, num_words, lang), lang)
        for doc_id in doc_ids
        for lang in [list(LANGUAGES)[doc_id % 3]]
    ]


@pytest.fixture(scope="module")
def model(documents):
    edge_case_rows = [
        (None, "unlabelled", None),
        (1, None, "textless"),
        (1, "", "textless"),
    ]
    return fit_language_model(
        documents([*make_labelled_rows(range(30), 100), *edge_case_rows], "lang")
    )


@pytest.mark.parametrize(("order", "tile"), [(1, 10**6), (3, 100), (6, 10**6)])
def test_code_lengths_match_reference_ppm(documents, monkeypatch, order, tile):
    monkeypatch.setattr(language, "TILE", tile)
    training_texts = [
        generate_text(1),
        generate_text(2, 30, "bb"),
        "abracadabra",
        "abracadabra",
        "a",
    ]
    texts = [
        generate_text(3),
        generate_text(4, 9, "cc"),
        "abracadabra",
        "a",
        "z",
        "cadabrz",
        *EDGE_CASE_TEXTS[-2:],
    ]
    model = fit_language_model(
        documents([(1, text, "xx") for text in training_texts], "lang"), order
    )

    actual = [
        bits
        for _, bits in collect_sorted_tuples(
            identify_languages(documents(enumerate(texts)), model), "doc_id", "bits"
        )
    ]
    assert actual == pytest.approx(
        [plain.ppm_bits(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize(("order", "max_grams", "tile"), [(1, 1, 10**6), (3, 200, 100)])
def test_model_too_large_to_collect_preserves_all_counts_and_languages(
    documents, monkeypatch, order, max_grams, tile
):
    monkeypatch.setattr(language, "TILE", tile)
    training_texts = {lang: generate_text(1, 100, lang) for lang in LANGUAGES} | {
        "twin": generate_text(1, 100, "aa")
    }
    large_model = fit_language_model(
        documents([(1, text, lang) for lang, text in training_texts.items()], "lang"),
        order,
        max_grams,
    )
    texts = [
        *(generate_text(2, 40, lang) for lang in LANGUAGES),
        "z",
        *EDGE_CASE_TEXTS[-2:],
    ]
    docs_df = documents([*enumerate(texts), (1, texts[1]), (None, None), (-1, "12 !")])

    actual = collect_sorted_tuples(identify_languages(docs_df, large_model))
    assert (
        actual[:2] == [(None, "und", 0, None), (-1, "und", 0, None)]
        and len(actual) == len(texts) + 3
    )
    for doc_id, lang, score, bits in actual[2:]:
        expected_bits = {
            name: plain.ppm_bits([text], texts[doc_id], order)
            for name, text in training_texts.items()
        }
        assert (lang, bits) == (
            min(expected_bits, key=expected_bits.get),
            pytest.approx(min(expected_bits.values())),
        )
        assert score == pytest.approx(
            1
            / sum(
                2 ** (expected_bits[lang] - other) for other in expected_bits.values()
            )
        )
    assert collect_sorted_tuples(
        filter_by_language(docs_df, large_model), "doc_id"
    ) == [row[:1] for row in actual if row[2] >= 0.65]


def test_full_and_pruned_models_identify_held_out_texts(documents, model):
    pruned_model = fit_language_model(
        documents(make_labelled_rows(range(30), 100), "lang"), max_grams=300
    )
    assert sum(len(ngrams) for ngrams, _ in pruned_model.counts.values()) == 300
    assert pruned_model.counts.keys() == model.counts.keys() == LANGUAGES.keys()

    rows = make_labelled_rows(range(100, 250), 12)
    mislabelled_df = documents(
        [(doc_id, text, "aa") for doc_id, text, _ in rows], "lang"
    )
    for fitted_model in (model, pruned_model):
        assert collect_sorted_tuples(
            identify_languages(mislabelled_df, fitted_model), "doc_id", "language"
        ) == [(doc_id, lang) for doc_id, _, lang in rows]


def test_pruning_keeps_ngrams_with_highest_relative_frequency(
    documents, model, tiny_slices
):
    pruned_model = fit_language_model(
        documents(make_labelled_rows(range(30), 100), "lang"), max_grams=500
    )
    ranked_ngrams = sorted(
        (-frequency, lang, ngram)
        for lang, (ngrams, counts) in model.counts.items()
        for ngram, frequency in zip(ngrams, counts / counts.sum(), strict=True)
    )
    retained_ngrams = {
        (lang, ngram)
        for lang, (ngrams, _) in pruned_model.counts.items()
        for ngram in ngrams
    }
    assert retained_ngrams == {(lang, ngram) for _, lang, ngram in ranked_ngrams[:500]}


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    documents, model
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ! 😀"),
        *[(4, generate_text(1, 2_000) + generate_text(2, 90_000, "bb"))] * 2,
        (None, "жи"),
    ]
    actual = collect_sorted_tuples(identify_languages(documents(rows), model))

    assert [row[:2] for row in actual] == [
        (None, "cc"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "bb"),
        (4, "bb"),
    ]
    assert [row[2:] for row in actual[1:4]] == [(0, None)] * 3 and all(
        0 <= row[2] <= 1 for row in actual
    )


def test_ties_resolve_alphabetically_and_are_filtered_out(documents):
    duplicates_df = documents([(1, "same text", "y"), (2, "same text", "x")], "lang")
    model = fit_language_model(duplicates_df)
    assert (
        collect_sorted_tuples(
            identify_languages(duplicates_df, model), "language", "score"
        )
        == [("x", 0.5)] * 2
    )
    assert filter_by_language(duplicates_df, model).count() == 0


def test_filter_keeps_requested_languages_and_preserves_columns(documents, model):
    docs_df = documents(
        [*make_labelled_rows(range(100, 106), 20), (7, None, "aa"), (8, "42", "aa")],
        "lang",
    )
    filtered_df = filter_by_language(docs_df, model)

    assert (
        filtered_df.columns == docs_df.columns
        and [row["guess"] for row in collect_dicts(filtered_df)] == ["extra"] * 6
    )
    assert (
        collect_sorted_tuples(filter_by_language(docs_df, model, ["bb"]), "lang")
        == [("bb",)] * 2
    )


def test_handles_empty_inputs(documents, model):
    empty_df = documents([], "lang")
    empty_model = fit_language_model(empty_df)
    assert (
        identify_languages(empty_df, model).count()
        == filter_by_language(documents([(1, "a")]), empty_model).count()
        == 0
    )
    assert collect_sorted_tuples(
        identify_languages(documents([(1, "text")]), empty_model)
    ) == [(1, "und", 0, None)]
