"""Tests for the weighted hash tree: shard balance and data movement during rebalancing."""

import re
from collections import Counter, defaultdict

import pytest

from rosterflow.llm.sharding import ShardTree, assign_shards
from tests.support.tables import collect_dicts, collect_sorted_tuples

NUM_KEYS = 20_000


def get_shard_assignments(spark, *trees):
    return [
        tree.with_shard(spark.range(NUM_KEYS), "id").toArrow()["shard"].to_pylist()
        for tree in trees
    ]


def assert_proportional(assignments, tree):
    weights = [tree.weights.get(shard, 1) for shard in range(tree.shards)]
    counts = Counter(assignments)
    assert counts.keys() == set(range(tree.shards))
    for shard, weight in enumerate(weights):
        expected = NUM_KEYS * weight / sum(weights)
        assert abs(counts[shard] - expected) < 4.5 * expected**0.5


@pytest.mark.parametrize("count", [1, 5, 22, 40, 41, 47])
def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark, count):
    before, after = get_shard_assignments(spark, ShardTree(count), ShardTree(count + 1))
    assert {new for old, new in zip(before, after, strict=True) if old != new} == {
        count
    }
    assert_proportional(after, ShardTree(count + 1))


def test_increasing_shard_weight_moves_rows_only_to_subtrees_containing_it(spark):
    reweighted_tree = ShardTree(43, weights={7: 4.0})
    before, after = get_shard_assignments(spark, ShardTree(43), reweighted_tree)
    assert_proportional(after, reweighted_tree)
    for old, new in set(zip(before, after, strict=True)):
        diverging_span = next(
            (span for span in (20, 5, 1) if old // span != new // span), None
        )
        assert diverging_span is None or new // diverging_span == 7 // diverging_span


def test_reweighting_within_rack_moves_rows_only_within_rack(spark):
    before, after = get_shard_assignments(
        spark, ShardTree(40), ShardTree(40, weights={5: 1.5, 6: 0.5})
    )
    assert {
        (old // 5, new // 5)
        for old, new in zip(before, after, strict=True)
        if old != new
    } == {(1, 1)}


def test_assigns_contiguous_slots_and_preserves_rows_and_columns(
    documents, corpus, tiny_slices
):
    rows = [
        *corpus.items(),
        *corpus.items(),
        (None, "a"),
        (None, "b"),
        (2**63 - 1, None),
    ]
    docs = documents(rows)
    sharded_df = assign_shards(
        docs, ShardTree(7, shards_per_rack=2, racks_per_region=2)
    )

    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for row in collect_dicts(sharded_df):
        assert (row["region"], row["rack"], row["row"]) == (
            row["shard"] // 4,
            row["shard"] // 2,
            "extra",
        )
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_doc_id[row["doc_id"]].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())
    assert Counter(collect_sorted_tuples(sharded_df, "doc_id", "text")) == Counter(rows)
    assert sorted(sharded_df.columns) == sorted([*docs.columns, "region", "rack"])


def test_text_key_colocates_duplicates_without_python_udfs(documents, capsys):
    sharded_df = assign_shards(
        documents((i, str(i % 9)) for i in range(90)), ShardTree(40), key="text"
    )
    assert sharded_df.select("text", "shard").distinct().count() == 9
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(documents):
    assert assign_shards(documents([]), ShardTree(3)).count() == 0


@pytest.mark.parametrize(
    "settings",
    [{"shards": 0}, {"shards": 2, "weights": {2: 1}}, {"shards": 2, "weights": {0: 0}}],
)
def test_rejects_invalid_tree_settings(settings):
    with pytest.raises(ValueError):
        ShardTree(**settings)
