"""Tests for the generic DataFrame operators against brute-force reference results."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.helpers import (
    assert_same_rows,
    executed_plan,
    create_df,
    collect_sorted_rows,
)
from tilth.operators.components import connected_components
from tilth.operators.joins import join_lookup
from tilth.operators.ordering import (
    BLOCK,
    sort_into_blocks,
    neighbours,
    number_distinct_rows,
    number_rows,
    with_running_totals,
)
from tilth.operators.quantiles import exact_quantiles
from tilth.operators.selection import (
    deduplicate_rows,
    first_per_key,
    last_per_key,
    prefilter_latest,
    top_rows,
)
from tilth.operators.sizing import shuffle_tasks, estimate_task_count
from tilth.scratch import materialize

pytestmark = pytest.mark.usefixtures("many_tasks")


def max_partition_share(df, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    keys = [*random.Random(1).sample(range(-(10**15), 10**15), 500), *[7] * 250]
    df = create_df(spark, "key bigint", [(key,) for key in keys]).repartition(
        partitions
    )

    numbered_df = number_rows(df, ["key"], "id", first=2**40)

    assert collect_sorted_rows(numbered_df, "id", "key") == list(
        enumerate(sorted(keys), start=2**40)
    )


def test_number_distinct_rows_deduplicates_across_partitions_with_small_blocks(
    spark, small_tasks
):
    columns = ("nullif(id % 300, 0) AS key", "nullif(double(id % 7), 0D) AS measure")
    df = spark.range(6300, numPartitions=5).selectExpr(*columns)

    numbered_df = number_distinct_rows(df, ["key"], "number")

    keys = [key for key in (*range(1, 300), None) for _ in range(7)]
    assert collect_sorted_rows(numbered_df, "number", "key") == list(
        enumerate(keys, start=1)
    )
    assert collect_sorted_rows(numbered_df.drop("number")) == collect_sorted_rows(
        df.distinct()
    )
    assert len(numbered_df.inputFiles()) > shuffle_tasks(df)
    with pytest.raises(ValueError, match="floating-point"):
        number_distinct_rows(df, ["measure"], "number")


def test_duplicate_rows_are_split_across_blocks(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    assert max_partition_share(sort_into_blocks(duplicates_df, ["key"]), BLOCK) < 0.25


@pytest.mark.parametrize("stored", [True, False], ids=["files", "no files"])
def test_block_size_stays_bounded_as_input_grows(spark, small_tasks, stored):
    def get_max_block_size(row_count: int) -> float:
        df = (
            materialize(spark.range(row_count), "ids")
            if stored
            else spark.range(row_count)
        )
        return row_count * max_partition_share(sort_into_blocks(df, ["id"]), BLOCK)

    assert get_max_block_size(20_000) < 2 * get_max_block_size(4_000)


def test_small_table_join_uses_default_task_count(spark):
    ids_df = materialize(spark.range(50_000), "ids")
    assert estimate_task_count(ids_df.join(ids_df, "id")) == shuffle_tasks(ids_df)


@pytest.mark.parametrize("held_rows", [1, 15_000, 100_000])
def test_prefilter_keeps_all_latest_rows_including_ties(spark, held_rows):
    df = spark.range(35_000, numPartitions=1).selectExpr(
        "id",
        "nullif(string(id % 7), '0') AS farm",
        "id % 3 AS day",
        "if(id % 7 = 1 OR id % 11 = 0, NULL, timestamp_seconds(hash(id) % 200)) AS time",
    )
    is_latest_expr = "time <=> max(time) OVER (PARTITION BY farm, day) AS newest"
    latest_rows = collect_sorted_rows(
        df.selectExpr("*", is_latest_expr).filter("newest").drop("newest")
    )

    filtered_df = prefilter_latest(df, ["farm", "day"], "time", held_rows)

    assert (
        collect_sorted_rows(
            filtered_df.selectExpr("*", is_latest_expr).filter("newest").drop("newest")
        )
        == latest_rows
    )
    assert filtered_df.count() < 1.1 * len(latest_rows)


def test_running_totals_carry_across_blocks(spark):
    amounts = {
        key: random.Random(2).choices(range(9), k=60) for key in ("a", "b", None)
    }
    rows = [
        (key, position, amount)
        for key, values in amounts.items()
        for position, amount in enumerate(values)
    ]

    result = with_running_totals(
        create_df(spark, "key string, place int, x int", rows),
        ["key"],
        "place",
        floor(col("place") / 7),
        ["x"],
    )

    expected = [
        (key, position, running_total, sum(values))
        for key, values in amounts.items()
        for position, running_total in enumerate(accumulate(values))
    ]
    assert_same_rows(
        collect_sorted_rows(result, "key", "place", "running_x", "total_x"), expected
    )


def test_neighbours_are_found_across_empty_blocks(spark):
    positions = {"a": [1, 2, 9, 10, 55, 56, 300], "b": [4], "c": [-20, 20]}
    df = create_df(
        spark,
        "key string, x int",
        [(key, x) for key, values in positions.items() for x in values],
    )

    result = neighbours(df, "key", "x", floor(col("x") / 10))

    assert collect_sorted_rows(result) == [
        (key, *pair) for key, values in positions.items() for pair in pairwise(values)
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.normal(size=1001),
        "tied": rng.integers(0, 4, 800),
        "one": [2.5],
        None: [1, 4],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("none", None)]
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}

    result = exact_quantiles(
        create_df(spark, "key string, x double", rows), ["key"], "x", probabilities
    )

    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_selects_one_entire_row_per_key(spark):
    df = create_df(
        spark,
        "key string, place int, x string",
        [("a", 2, "late"), ("a", 1, None), (None, 3, "z")],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["place"])) == [
        (None, 3, "z"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["place"])) == [
        (None, 3, "z"),
        ("a", 2, "late"),
    ]
    assert collect_sorted_rows(top_rows(df, 1, ["place"], per=["key"])) == [
        (None, 3, "z"),
        ("a", 1, None),
    ]


def test_deduplicate_rows_keeps_first_occurrence(spark):
    df = create_df(
        spark,
        "place int, x string",
        [(5, None), (2, None), (9, "a"), (4, "a"), (7, "A")],
    )
    assert collect_sorted_rows(deduplicate_rows(df, "place")) == [
        (2, None),
        (4, "a"),
        (7, "A"),
    ]


def test_small_lookup_is_broadcast(spark):
    joined_df = join_lookup(
        spark.range(10**9), spark.range(10).withColumn("x", lit(1)), ["id"]
    )
    assert "BroadcastHashJoin" in executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_mitigates_key_skew(spark, no_broadcast, how):
    skewed_key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 700)
    df = spark.range(9000, numPartitions=4).withColumn("key", skewed_key)
    lookup_df = spark.range(1000).select(
        (col("id") % 500).alias("key"), col("id").alias("x")
    )
    join_condition = col("x") != col("id")

    joined_df = join_lookup(df, lookup_df, ["key"], how, where=join_condition)

    baseline_df = df.join(
        lookup_df, (df.key == lookup_df.key) & join_condition, how
    ).drop(lookup_df.key)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
    assert max_partition_share(baseline_df, spark_partition_id()) > 0.4
    assert max_partition_share(joined_df, spark_partition_id()) < 0.25


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(1000), 400)))
    edges = chain + [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    labelled_df = connected_components(create_df(spark, "a bigint, b bigint", edges))

    actual = labelled_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(components.values()))
    )
