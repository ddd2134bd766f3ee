"""Tests for the predefined corpus queries on the sample tables."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rosterflow.llm import queries
from tests.llm import plain
from tests.llm.prose import generate_text
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(sample):
    return sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_source_mix(spark, sample, rows):
    actual = sorted(
        collect_dicts(queries.source_mix(spark, sample)), key=lambda row: row["doc_id"]
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row, result in zip(rows, actual, strict=True):
        assert (
            result["size"] == len(plain.blank_words(row["text"]))
            and result["taken"] <= 2 * result["size"]
        )
        source_sizes[row["source"]] += result["size"]
        sampled_sizes[row["source"]] += result["taken"]
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = plain.compute_water_filling_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )

    assert {row["source"]: row["source_size"] for row in actual} == source_sizes
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(
        targets, abs=max(row["size"] for row in actual)
    )


def test_repeated_chunks(spark, sample, texts):
    seen = set()
    for doc_id, n_bytes, n_removed, _, text in collect_sorted_tuples(
        queries.repeated_chunks(spark, sample)
    ):
        assert n_bytes == len(texts[doc_id].encode()) == n_removed + len(text.encode())
        assert text == "" or n_bytes < 100 or texts[doc_id] not in seen
        seen.add(texts[doc_id])
    assert seen == set(texts.values())


def test_simhash_components(spark, sample, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    clusters = plain.components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert collect_sorted_tuples(queries.simhash_components(spark, sample)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id]) for doc_id in texts
    ]


def assert_overlap_matches_its_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            Path(queries.__file__).with_name("benchmark_overlap.sql").read_text()
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, str(data_dir)), expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_benchmark_overlap_matches_reference_sql(spark, sample_root, size):
    assert_overlap_matches_its_sql(spark, sample_root / size)


def test_benchmark_overlap_matches_reference_sql_on_edge_cases_and_long_texts(
    spark, corpus, tmp_path
):
    passage = generate_text("passage", 60)
    tables = {
        "documents": {
            "doc_id": [*corpus, None, 2, 2],
            "text": [*corpus.values(), passage, passage, "clean"],
        },
        "benchmark": {
            "item_id": [10, 2, 2, 3, None],
            "text": [passage, passage[50:], "one, TWO", None, "X"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert_overlap_matches_its_sql(spark, tmp_path)


def test_token_sequences(spark, sample, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    offset = 0
    expected = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert collect_sorted_tuples(queries.token_sequences(spark, sample)) == expected


def test_repeated_strings(spark, sample, texts):
    reference_results = zip(
        texts.items(), plain.remove_repeated_substrings(texts.values()), strict=True
    )
    assert collect_sorted_tuples(queries.repeated_strings(spark, sample)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in reference_results
    ]


def test_shard_assignment(spark, sample, texts):
    actual = collect_sorted_tuples(
        queries.shard_assignment(spark, sample),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "grown_shard",
    )
    assert [row[:4] for row in actual] == [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert all(
        0 <= shard < 40 and new_shard in (shard, 40) for *_, shard, new_shard in actual
    )


def test_quality_scores(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, data_dir))
    }
    assert all(
        (row["held_out"], row["predicted"])
        == (is_held_out(doc_id), row["score"] >= 0.7)
        for doc_id, row in actual.items()
    )

    held_out = [
        label for label in read_rows(data_dir, "labels") if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    actual[label["doc_id"]]["predicted"] == quality
                    for label in held_out
                    if label["quality"] == quality
                ]
            )
            > 0.9
        )


def test_document_languages(spark, sample, rows):
    actual = collect_sorted_tuples(
        queries.document_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in actual] == [
        (row["doc_id"], is_held_out(row["doc_id"])) for row in rows
    ]
    assert (
        np.mean(
            [
                row["lang"] == lang
                for row, (_, held_out, lang) in zip(rows, actual, strict=True)
                if held_out
            ]
        )
        > 0.95
    )
