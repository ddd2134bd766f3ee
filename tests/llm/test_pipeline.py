"""Tests for the corpus pipeline, checking each stage on the output of the previous one."""

from collections import Counter

import pytest

import corpus_pipeline
from rosterflow.storage.scratch import materialize
from tests.llm.prose import EDGE_CASE_TEXTS, generate_text
from tests.support.tables import collect_sorted_tuples

BENCHMARK_ITEM = generate_text("benchmark item", 40)
CLEAN_ROWS = [
    (i, generate_text(i, 150, lang), lang, f"source {i % 4}")
    for i in range(60)
    for lang in ["aa" if i % 3 else "bb"]
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, documents, folder):
    long_text = generate_text("long", 20_000)
    texts_to_drop = {
        100: None,
        101: "12 34 !",
        102: CLEAN_ROWS[1][1],
        103: long_text + " more",
        104: f"{generate_text(104)} {BENCHMARK_ITEM}",
    }
    rows = [
        *CLEAN_ROWS,
        CLEAN_ROWS[2],
        (99, long_text, None, None),
        *((doc_id, text, "aa", "source 0") for doc_id, text in texts_to_drop.items()),
    ]
    docs_df = input_df = documents(rows, "lang", "source")
    docs_df.write.parquet(f"{folder}/documents.parquet")

    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, folder), name).rows
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
        )

    assert [set(id_counts[i] - id_counts[i + 1]) for i in range(3)] == [
        {100, 101},
        {2, 102, 103},
        {104},
    ]
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and set(id_counts[4].values()) == {1, 2}
        and id_counts[5] == id_counts[4]
    )
    assert docs_df.select("shard", "slot").distinct().count() == id_counts[5].total()
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(docs_df)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("language_id", 11),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", 19),
        ("sharding", 19),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(
    spark, documents, folder, name, count
):
    rows = [
        *[(doc_id, text, "aa", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        * 2,
        *[(None, generate_text(1), None, "s")] * 3,
    ]
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(rows, "lang", "source"), folder
        ).count()
        == count
    )


def test_mixing_stage_handles_edge_case_rows_in_isolation(spark, documents, folder):
    rows = [
        *[(1, "a b", None, None)] * 2,
        (None, "c d", "aa", None),
        (1, "e f", "aa", None),
        (2, None, None, "s"),
    ]
    text_counts = Counter(
        text
        for (text,) in collect_sorted_tuples(
            corpus_pipeline.mix(spark, documents(rows, "lang", "source"), folder),
            "text",
        )
    )
    assert text_counts.total() == 6 and text_counts >= Counter(
        {"a b": 2, "c d": 1, "e f": 1}
    )


def test_empty_input_passes_through_all_stages(spark, documents, folder):
    documents([], "lang", "source").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, documents, folder, monkeypatch, capsys
):
    def filter_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def filter_low_ids(spark, docs_df, sf_dir):
        calls.append("low")
        return docs_df.filter(
            "doc_id < 10"
            if calls.count("low") > 1
            else "isnull(raise_error('made-up failure'))"
        )

    calls, state_dir = [], f"{folder}/state"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("low", filter_low_ids)]
    )
    documents(CLEAN_ROWS, "lang", "source").write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, folder, state_dir)

    corpus_pipeline.main(["--data", folder, "--state", state_dir])
    assert capsys.readouterr().out.split() == ["even", "30", "rows", "low", "5", "rows"]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder, state_dir), "doc_id"
    ) == [(i,) for i in range(0, 10, 2)]
    assert calls == ["even", "low", "low"]
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(spark, f"{folder}/other", state_dir)
