"""Tests comparing distributed operators with brute-force results on multi-partition inputs."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from salesmart.literals import literal_table
from salesmart.operators import components
from salesmart.operators.components import connected_components
from salesmart.operators.joins import join_salted
from salesmart.operators.ranking import (
    add_average_rank,
    compute_exact_medians,
    add_running_totals,
)
from salesmart.session import using_settings
from tests import brute_force
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = [("hot" if i > 40 else f"g{i // 3}", i, i * 3 - 50) for i in range(300)]
    df = literal_table(spark, rows[::-1], "g STRING, i INT, amount INT")
    result = add_running_totals(df, ["i"], {"sum": col("amount")}, groups=["g"])
    expected = [
        (
            i,
            sum(a for h, j, a in rows if h == g and j <= i),
            sum(a for h, _, a in rows if h == g),
        )
        for g, i, _ in rows
    ]
    assert_same_rows(
        result.select("i", "sum_so_far", "sum_overall").collect(), expected
    )


def test_average_rank_handles_many_ties(spark):
    rng = random.Random(1)
    values = [
        rng.choice([5.0, float(rng.randrange(-20, 20)), rng.random()])
        for _ in range(600)
    ]
    df = literal_table(spark, enumerate(values), "i INT, value DOUBLE")
    ranked = add_average_rank(df, "value", name="rank", row_id="i")
    ranks = [row.rank for row in ranked.orderBy("i").collect()]
    assert ranks == pd.Series(values).rank(ascending=False).tolist()
    assert sum(ranks) == 600 * 601 / 2


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(6)) for _ in range(size)] for size in range(1, 30)
    }
    groups[0] = [rng.random() for _ in range(1000)]
    rows = [(group, value) for group, values in groups.items() for value in values]
    medians = compute_exact_medians(
        literal_table(spark, rows, "g INT, v DOUBLE"), "g", "v"
    )
    expected = [
        (group, statistics.median(values), len(values))
        for group, values in groups.items()
    ]
    assert sorted(medians.collect()) == sorted(expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    keys = ["hot"] * 3000 + [None] * 1500 + ["cold", "unlisted"]
    key_counts = Counter(keys[:-1])
    skewed_df = literal_table(spark, enumerate(keys), "i INT, k STRING")
    lookup_df = literal_table(spark, key_counts.items(), "k STRING, n BIGINT")
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = join_salted(
            skewed_df, lookup_df, ["k"], size="n", row_id="i", how="left"
        )
        rows = joined.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(i, k, key_counts.get(k)) for i, k in enumerate(keys)],
    )
    assert max(Counter(row.task for row in rows).values()) < len(keys) / 5


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_join_distributes_hot_key_missing_from_lookup(spark):
    sales = spark.range(4000).selectExpr("id", "if(id % 2 = 0, -1, id) AS product")
    lookup_df = spark.range(4000).selectExpr("id AS product", "1 AS rating")
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = join_salted(sales, lookup_df, ["product"], row_id="id", how="left")
        assert largest_task_share(joined) < 0.2


def test_large_star_avoids_skew_from_converged_hub(spark):
    edges = spark.range(1, 4000).selectExpr(
        "id AS node", "if(id < 3900, 0, id + 1) AS parent"
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        updated_edges = components._large_star(
            edges, components._find_non_star_nodes(edges)
        )
        assert largest_task_share(updated_edges) < 0.2


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    nodes = list(range(400))
    random.Random(3).shuffle(nodes)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[201:398]),
    ]
    edges += [(nodes[398], nodes[398]), edges[0]]
    random.Random(4).shuffle(edges)
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    groups = brute_force.components(nodes, neighbours.__getitem__)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    result = connected_components(literal_table(spark, edges, "a BIGINT, b BIGINT"))
    assert sorted(result.collect()) == sorted(expected)
