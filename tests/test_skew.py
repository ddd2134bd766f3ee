"""Verify that skew handling distributes hot keys across tasks without changing results."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, spark_partition_id

from rosterflow.operators import running
from rosterflow.operators.ordering import Descending, sort_columns
from rosterflow.operators.skew import SkewPartitioner, lookup
from tests.support.tables import collect_sorted_tuples

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "hot", "hot", "hot", "cold"]),
        st.sampled_from([None, "", "a", "é", "￮", "🌿"]),
        st.sampled_from([None, -0.0, 0.0, 1.5, float("inf"), float("nan")]),
        st.none() | st.integers(-9, 9),
    ),
    min_size=25,
    max_size=80,
)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which mask skew on small datasets."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("keys", "order"),
    [
        (["key"], [Descending("text"), "number", "id"]),
        ([], [Descending("number"), "text", Descending("id")]),
    ],
)
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(values=ROWS_STRATEGY)
def test_running_aggregates_match_native_window_functions(
    spark, tiny_slices, keys, order, values
):
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(values)],
        "id int, key string, text string, number double, value int",
    )
    actual_df = running.with_running(
        df,
        keys,
        order,
        place=running.running_row_number(),
        size=running.group_size(),
        total=running.running_sum("value"),
        peak=running.running_max("value"),
        earlier=running.preceding_max("value"),
        greatest=running.group_max("value"),
    )

    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(*sort_columns(order))
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    max_cols = [
        F.max("value").over(window).alias(f"max_{i}")
        for i, window in enumerate((running_window, preceding_window, group_window))
    ]
    expected_df = df.select(
        "id",
        row_number().over(running_window),
        count("*").over(group_window),
        F.sum("value").over(running_window),
        *max_cols,
    )
    assert collect_sorted_tuples(
        actual_df.drop("key", "text", "number", "value")
    ) == collect_sorted_tuples(expected_df)


def test_strings_are_concatenated_in_order_across_slices(spark, tiny_slices):
    df = spark.range(60).selectExpr(
        "id < 58 AS key", "id", "CAST(id AS string) AS text"
    )
    groups = running.OrderedGroups(df, ["key"], [Descending("id")])
    expected = "'".join(map(str, reversed(range(58))))

    assert collect_sorted_tuples(groups.joined(df, "text", "'")) == [
        (False, 2, "59'58"),
        (True, 58, expected),
    ]


@pytest.mark.parametrize("n", [1, 4, 5, 60, 103])
def test_nth_smallest_is_exact_for_skewed_values(spark, tiny_slices, n):
    values = sorted(
        [-(2**63), 2**63 - 1, *range(-50, 40), *(7**power for power in range(10, 21))]
    )
    assert (
        running.nth_smallest(spark.createDataFrame(zip(values), "id bigint"), "id", n)
        == values[n - 1]
    )


def test_hot_key_is_split_despite_ties_in_leading_sort_column(spark, plain_shuffles):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, id, -1) AS key",
        "timestamp_micros(1700000000000001) AS time",
        "md5(CAST(id AS string)) AS name",
    )
    order = [Descending("time"), "name"]
    slice_sizes = dict(
        SkewPartitioner(df, ["key"], order)
        .with_slice(df, "slice")
        .groupBy("slice")
        .count()
        .collect()
    )

    assert slice_sizes.pop(None) == 100_000
    assert max(slice_sizes.values()) < 15_000
    assert (
        get_max_partition_fraction(
            running.with_running(df, ["key"], order, place=running.running_row_number())
        )
        < 0.3
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, plain_shuffles, hot_key):
    df = spark.range(0, 90_000, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, id, {hot_key}) AS key"
    )
    counts_df = df.groupBy("key").count()

    assert get_max_partition_fraction(df.join(counts_df, "key", "left").fillna(0)) > 0.6
    assert get_max_partition_fraction(lookup(df, counts_df, ["key"]).fillna(0)) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_matches_native_join(spark, tiny_slices, how, key_type):
    df = spark.range(0, 60, numPartitions=5).selectExpr(
        "CASE WHEN id < 30 THEN id % 2 WHEN id < 40 THEN id END AS key", "id"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (31, "c"), (None, "d")], f"key {key_type}, value string"
    )
    assert collect_sorted_tuples(
        lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_small_lookup_table_is_broadcast_without_salting(spark, capsys):
    lookup(
        spark.range(90_000).selectExpr("id % 2 AS id"), spark.range(5), ["id"]
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")
