"""Tests for the quality classifier, evaluated on held-out documents."""

import pytest
from pyspark.sql.functions import array_repeat, col, xxhash64

from rosterflow.llm.quality import (
    _sample_features,
    fit_and_score_quality,
    score_quality,
)
from rosterflow.llm.text_features import FEATURES
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text
from tests.support.tables import collect_sorted_tuples

# Transforms that corrupt synthetic text to produce low-quality documents.
NOISE_TRANSFORMS = [
    str.upper,
    lambda text: text.replace(" ", " </td><td> "),
    lambda text: text[:60] * 20,
    lambda text: " ".join(str(len(word) * 1_237) for word in text.split()),
]


def is_good(doc_id):
    return doc_id % 5 > 0


def make_document_text(doc_id):
    text = generate_text(doc_id, 60 + doc_id % 200, "aa" if doc_id % 3 else "bb")
    return text if is_good(doc_id) else NOISE_TRANSFORMS[doc_id % 4](text)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.fixture(scope="module")
def learn(spark, documents):
    def fit_and_score(trusted_ids, doc_ids=range(1_500)):
        docs = documents((doc_id, make_document_text(doc_id)) for doc_id in doc_ids)
        return fit_and_score_quality(
            docs,
            ids(spark, trusted_ids),
            learn_from=col("doc_id") < 1_200,
            max_examples=1_000,
        )

    return fit_and_score


@pytest.fixture(scope="module")
def learned(learn):
    return learn(filter(is_good, range(600)))


def test_classifies_held_out_documents_without_negative_labels(learned):
    held_out = collect_sorted_tuples(learned.scores.filter("doc_id >= 1200"))
    assert (
        sum((score >= 0.7) == is_good(doc_id) for doc_id, score in held_out)
        >= 0.98 * len(held_out)
        == 294
    )
    assert learned.model.prior == pytest.approx(0.8, abs=0.03)


def test_scores_ignore_held_out_labels_duplicate_labels_and_row_order(learn, learned):
    trusted_ids = [*filter(is_good, range(600)), 1, 1, None, *range(1_200, 1_500, 5)]
    assert collect_sorted_tuples(
        learn(trusted_ids, reversed(range(1_500))).scores
    ) == collect_sorted_tuples(learned.scores)


def test_score_depends_only_on_full_text(documents, learned):
    text_with_noisy_suffix = generate_text(1, 300) + generate_text(2, 60_000).upper()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text_with_noisy_suffix]),
        (None, make_document_text(1)),
        (50, make_document_text(1)),
        (50, make_document_text(1)),
    ]
    scores = collect_sorted_tuples(score_quality(documents(rows), learned.model))

    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[0] == scores_by_id[1] and scores_by_id[len(EDGE_CASE_TEXTS)] < 0.5
    )
    assert (
        scores_by_id[None]
        == scores_by_id[50]
        == dict(collect_sorted_tuples(learned.scores))[1]
    )


@pytest.mark.parametrize("size", [1, 300, 9_000])
def test_sample_selects_rows_with_lowest_hashes(spark, size):
    features = array_repeat(col("doc_id").cast("float"), len(FEATURES))
    features_df = spark.range(5_000).toDF("doc_id").withColumn("features", features)
    lowest_hash_rows = sorted(
        features_df.select(xxhash64("doc_id", "features"), "doc_id").collect()
    )[:size]
    assert _sample_features(features_df, size)[:, 0].tolist() == [
        doc_id for _, doc_id in lowest_hash_rows
    ]


def test_handles_missing_training_data(spark, documents):
    assert collect_sorted_tuples(
        fit_and_score_quality(
            documents([(1, "a"), (None, None)]), ids(spark, [None])
        ).scores
    ) == [(None, 0.5), (1, 0.5)]
    assert fit_and_score_quality(documents([]), ids(spark, [1])).scores.count() == 0
