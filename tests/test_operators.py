"""Tests that compare the generic operators with naive reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    day,
    get_executed_plan,
    receipts,
    collect_rows,
    settings,
)
from tillmart.operators.as_of import as_of_join
from tillmart.operators.components import component_roots
from tillmart.operators.cooccurrence import frequent_pairs, weighted_sets
from tillmart.operators.itemsets import frequent_sets
from tillmart.operators.joins import SALT, HotKeys, lookup_join, null_safe_anti_join
from tillmart.operators.rows import max_per_key, missing_copies, repeat_rows
from tillmart.operators.tiles import with_quantile_scores


def max_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    lookup_df = spark.range(600).select(
        (col("id") % 400).alias("key"), col("id").alias("value")
    )
    return spark.range(6000).select(key.alias("key"), "id"), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(skewed, nothing_is_small, how):
    df, lookup_df = skewed
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_distributes_hot_and_null_keys(
    spark, skewed, nothing_is_small
):
    df, lookup_df = skewed
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, fixed_partitions_conf):
        assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
        assert max_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.1
        duplicates_df = spark.range(0, 6400, 1, 64).select((col("id") * 0).alias("key"))
        assert (
            max_partition_fraction(lookup_join(duplicates_df, lookup_df, ["key"])) < 0.2
        )


def test_all_hot_keys_are_salted_regardless_of_key_count(spark):
    key = when(col("id") < 8000, col("id") % 100).otherwise(col("id")).alias("key")
    df = spark.range(10_000).select(key, "id")
    with settings(spark, {"spark.sql.shuffle.partitions": 125}):
        hot_keys = HotKeys(df, ["id"], ["key"])
        replicated_df = hot_keys.repeated(df.select("key").distinct(), ["key"])
    max_salt_by_key = dict(collect_rows(replicated_df.groupBy("key").agg(F.max(SALT))))
    assert max_salt_by_key == dict.fromkeys(range(100), 3) | dict.fromkeys(
        range(8000, 10_000), 0
    )
    assert hot_keys.repeated(df, ["id"]).count() == 10_000


def test_lookup_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    df = spark.range(200_000)
    wide_df = df.withColumn("value", md5(col("id").cast("string")))

    def get_join_plan(lookup_df):
        return get_executed_plan(lookup_join(df, lookup_df, ["id"]).agg(F.max("value")))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in get_join_plan(wide_df.filter("id < 10"))
        assert "BroadcastHashJoin" not in get_join_plan(wide_df)


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None), (None, None), (1, 2), (None, 1)], "a int, b int"
    )
    existing_df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    assert set(collect_rows(null_safe_anti_join(df, existing_df, ["a", "b"]))) == {
        (1, 2),
        (None, 1),
    }


def test_max_per_key_preserves_nulls_in_selected_row(spark):
    rows = [(1, 2, None), (1, 1, "z"), (1, None, "zz"), (2, None, "é"), (2, None, "z")]
    result_df = max_per_key(
        spark.createDataFrame(rows, "k int, a int, b string"), ["k"], "ab"
    )
    assert set(collect_rows(result_df)) == {(1, 2, None), (2, None, "é")}


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copy_counts = {"one": 1, "block": 4096, "over": 4097, "hot": 500_000}
    repeated_df = repeat_rows(
        spark.createDataFrame(list(copy_counts.items()), "name string, n long"), "n"
    )
    stats_df = repeated_df.groupBy("name").agg(
        F.count("*"), F.min("copy_no"), F.sum("copy_no")
    )
    assert set(collect_rows(stats_df)) == {
        (k, n, 1, n * (n + 1) // 2) for k, n in copy_counts.items()
    }
    assert max_partition_fraction(repeated_df) < 0.25


def test_missing_copies_is_a_multiset_difference(spark):
    source_df = spark.createDataFrame(
        [(1,)] * 5 + [(None,)] * 3 + [(2,), (3,)], "a int"
    )
    existing_df = spark.createDataFrame(
        [(1,)] * 2 + [(None,), (2,), (2,), (9,)], "a int"
    )
    assert_same_rows(
        missing_copies(source_df, existing_df), source_df.exceptAll(existing_df)
    )


def test_as_of_join_uses_latest_record_on_or_before_date(spark):
    changes = [
        (1, "2024-01-05", 10),
        (1, "2024-01-09", None),
        (1, None, 99),
        (2, "2024-01-01", 7),
    ]
    expected = [
        *[(1, "2024-01-04", None), (1, "2024-01-05", 10), (1, "2024-01-08", 10)],
        *[(1, "2024-01-08", 10), (1, "2024-01-10", None), (1, None, None)],
        *[(2, "2025-01-01", 7), (3, "2024-01-08", None), (None, "2024-01-08", None)],
    ]

    def make_prices_df(rows):
        parsed_rows = [
            (key, date_str and day(date_str), price) for key, date_str, price in rows
        ]
        return spark.createDataFrame(parsed_rows, "key int, day date, price int")

    result_df = as_of_join(
        make_prices_df(expected).drop("price"), make_prices_df(changes), ["key"], "day"
    )
    assert_same_rows(result_df, make_prices_df(expected))


@pytest.mark.parametrize("count", [1, 3, 700])
def test_quantile_scores_count_strictly_smaller_values(spark, count):
    rng = random.Random(count)
    values = [
        rng.choice([5, rng.randrange(-50, 50), rng.randrange(10**9)])
        for _ in range(count)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scored_df = with_quantile_scores(
            df, {"up": col("value"), "down": -col("value")}, 5
        )
    for value, asc_score, desc_score in collect_rows(scored_df):
        assert asc_score == 1 + 5 * sum(other < value for other in values) // count
        assert desc_score == 1 + 5 * sum(other > value for other in values) // count


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 600)
    chain = nodes[:100]
    spokes = nodes[101:400]
    other_nodes = nodes[400:]
    edges = [*zip(chain, chain[1:]), *[(nodes[100], spoke) for spoke in spokes]]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(150)
    ] + [(7777, 7777)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]

    roots_df = component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(collect_rows(roots_df)) == sorted(expected)


def make_weighted_sets(spark, groups):
    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    df = spark.createDataFrame(memberships + memberships[::5], "group long, item long")
    return weighted_sets(df, "group", "item")


@pytest.mark.parametrize(
    ("min_groups", "items_per_panel"), [(1, 256), (3, 256), (3, 30), (3, 7), (12, 7)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_groups, items_per_panel):
    rng = random.Random(5)
    groups = [rng.sample(range(-5, 25), rng.randrange(1, 8)) for _ in range(300)]
    groups += [range(-5, 200), range(-5, 150), range(140, 160), [1, 2], [1, 2]]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    ]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        pairs = collect_rows(
            frequent_pairs(
                make_weighted_sets(spark, groups), min_groups, items_per_panel
            )
        )
    assert sorted(pairs) == sorted(expected)


def test_frequent_sets_match_brute_force_counts_with_very_large_group(spark):
    rng = random.Random(8)
    groups = [
        sorted(rng.sample(range(-3, 12), rng.randrange(1, 7))) for _ in range(200)
    ]
    subset_counts = Counter(
        subset
        for group in groups
        for size in range(1, 7)
        for subset in combinations(group, size)
    )
    # The large group contains every item, so it adds one to every support count.
    expected = [
        (list(subset), n + 1) for subset, n in subset_counts.items() if n + 1 >= 4
    ]
    actual = collect_rows(
        frequent_sets(make_weighted_sets(spark, [*groups, range(-3, 5000)]), 4)
    )
    assert max(len(items) for items, _ in expected) >= 4 and sorted(actual) == sorted(
        expected
    )


def test_missing_copies_aggregates_only_after_shuffle(spark):
    df = receipts(spark, {}, {})
    plan = get_executed_plan(missing_copies(df.union(df), df))
    before_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "Union" in before_shuffle and "Aggregate" not in before_shuffle
