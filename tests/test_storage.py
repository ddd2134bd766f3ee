"""Tests for job state, the checkpoint directory and source table readers."""

import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from rosterflow.operators.changes import as_upserts, as_deletes, union_all
from rosterflow.plans.audits.load import source_tables_load
from rosterflow.sources.schemas import GROUP_MEMBERS
from rosterflow.sources.tables import Database, SchemaError, read_table
from rosterflow.storage import state as state_module
from rosterflow.storage.scratch import materialize, scratch_folder
from rosterflow.storage.state import JobState, publish, touched_buckets
from tests.support.people import members, person
from tests.support.tables import collect_sorted_tuples


def test_writes_are_not_visible_until_committed(spark, tmp_path):
    commit = publish(
        spark, str(tmp_path), numbers=spark.range(1), other=spark.range(2)
    ).begin()
    commit.replace("numbers", spark.range(3))
    assert JobState(spark, tmp_path).read("numbers").count() == 1

    commit.finish(step=2)
    state = JobState(spark, tmp_path)
    assert (
        state.read("numbers").count(),
        state.read("other").count(),
        state.values,
    ) == (3, 2, {"step": 2})
    with pytest.raises(KeyError, match="no table"):
        state.read("unknown")


def test_relative_state_dir_resolves_to_absolute_path(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path)
    assert (
        publish(spark, relative_path, numbers=spark.range(1)).folder
        == f"file:{tmp_path}"
    )


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    first_commit = JobState(spark, tmp_path).begin()
    second_commit = JobState(spark, tmp_path).begin()
    first_commit.finish(winner=1)
    with pytest.raises(FileExistsError):
        second_commit.finish(winner=2)
    assert JobState(spark, tmp_path).values == {"winner": 1}


def test_compaction_preserves_merged_and_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_PARTS", 2)
    state, expected = JobState(spark, tmp_path), {}
    for step in range(5):
        commit = state.begin()
        upserts_df = spark.range(step, step + 3).selectExpr(
            "id % 4 AS key", f"{step} AS value"
        )
        commit.merge(
            "pairs",
            union_all(
                as_upserts(upserts_df),
                as_deletes(spark.sql(f"SELECT {(step + 3) % 4}L AS key")),
            ),
            ["key"],
        )
        commit.append("steps", spark.range(step, step + 1))
        commit.finish()

        expected = {key % 4: step for key in range(step, step + 3)}
        assert dict(collect_sorted_tuples(state.read("pairs"))) == expected
        assert collect_sorted_tuples(state.read("steps")) == [
            (i,) for i in range(step + 1)
        ]
        assert (
            len({Path(file).parent for file in state.read("pairs").inputFiles()}) <= 3
        )


def test_small_commits_avoid_full_rewrite_and_history_reads_no_extra_commit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_module, "MAX_PARTS", 3)
    state = publish(
        spark,
        str(tmp_path),
        pairs=spark.range(500).selectExpr("id AS key", "0 AS value"),
        ids=spark.range(500),
    )
    for step in range(1, 10):
        commit = state.begin()
        changes_df = spark.sql(
            f"SELECT * FROM VALUES (0L, {step}, false), ({step}L, NULL, true) AS t(key, value, removed)"
        )
        commit.merge("pairs", changes_df, ["key"])
        commit.append("ids", spark.range(1))
        commit.log("steps", spark.range(step, step + 1))
        commit.finish()

    assert dict(collect_sorted_tuples(state.read("pairs"))) == {0: 9} | dict.fromkeys(
        range(10, 500), 0
    )
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}/*").count() < 600
        for name in ("pairs", "ids")
    )
    with mock.patch.object(JobState, "_read_record", side_effect=AssertionError):
        assert collect_sorted_tuples(state.history("steps")) == [
            (step,) for step in range(1, 10)
        ]


def test_clustered_table_read_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "MAX_PARTS", 1)
    state = JobState(spark, tmp_path)
    for step in range(3):
        commit = state.begin()
        commit.cluster("pairs", "key")
        commit.merge(
            "pairs",
            as_upserts(
                spark.range(step, 3_000).selectExpr("id AS key", f"{step} AS value")
            ),
            ["key"],
        )
        commit.finish()

    actual = dict(
        collect_sorted_tuples(
            state.read("pairs", spark.range(3).agg(touched_buckets("id")).first()[0])
        )
    )
    assert [actual[key] for key in range(3)] == [0, 1, 2] and len(actual) < 30
    assert state.read("pairs", []).count() == 0 and state.read("pairs").columns == [
        "key",
        "value",
    ]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    assert materialize(spark.range(3), "numbers").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "numbers")


def test_reload_overwrites_previous_load(spark, make_tables, tmp_path):
    source_tables_load(spark, make_tables(group_members=members(1, 2)), str(tmp_path))
    contacts = [
        person(contact_id, last_name=name)
        for contact_id, name in enumerate([None, "", "0"])
    ]
    source_tables_load(
        spark,
        make_tables(contacts=contacts, group_members=members(2, 2)),
        str(tmp_path),
    )

    state = JobState(spark, tmp_path)
    assert collect_sorted_tuples(state.read("group_members")) == [(1, 2)]
    assert collect_sorted_tuples(state.read("contacts"), "last_name") == [
        (None,),
        ("",),
        ("0",),
    ]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"group_id": [1]}, "contact_id must be bigint but is missing"),
        ({"group_id": ["1"], "contact_id": [1]}, "but is string"),
    ],
)
@pytest.mark.parametrize(
    "file", ["part-0", "part 9"], ids=["the only file", "a further file"]
)
def test_source_schema_mismatch_fails_before_any_write(
    spark, make_tables, tmp_path, columns, problem, file
):
    data_dir = make_tables()
    pq.write_table(
        pa.table(columns), f"{data_dir}/group_members.parquet/{file}.parquet"
    )

    with pytest.raises(SchemaError, match=problem):
        source_tables_load(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_jdbc_read_is_partitioned_by_id_and_cast_to_declared_schema(spark):
    source_df = spark.createDataFrame(
        [(9, 3, "x"), (8, 70, "y")], "contact_id int, group_id int, unused string"
    )
    database = Database("jdbc:made-up://crm", {"user": "reader"}, partitions=4)

    with mock.patch.object(DataFrameReader, "jdbc", return_value=source_df) as jdbc:
        actual_df = read_table(spark, database, "group_members")
    jdbc.assert_called_with(
        database.url,
        "group_members",
        "group_id",
        3,
        70,
        4,
        properties={"user": "reader"},
    )
    assert actual_df.schema == GROUP_MEMBERS and collect_sorted_tuples(actual_df) == [
        (3, 9),
        (70, 8),
    ]
