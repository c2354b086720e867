"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which flatten every component into a star in about log(n) rounds.
Between rounds, each task applies path compression to its local edges, eliminating most rounds.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize
from salesmart.session import register_module_by_value

register_module_by_value(__name__)


def _compress_paths_in_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Within each batch of edges, point every node to the smallest node reachable from it."""
    for batch in batches:
        nodes, endpoints = np.unique(batch.to_numpy().ravel(), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = root != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _compress_paths_locally(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInPandas(_compress_paths_in_batches, edges.schema), "links"
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star."""
    parent_nodes = edges.selectExpr("parent AS node", "NULL AS parent")
    node_stats = (
        edges.union(parent_nodes)
        .groupBy("node")
        .agg(
            count("parent").alias("parents"),
            count_if(col("parent").isNull()).alias("children"),
            F.min("parent").alias("least_parent"),
        )
    )
    return materialize(
        node_stats.where("parents > 1 OR (parents = 1 AND children > 0)"), "unsettled"
    )


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    internal_nodes = non_star_nodes.where("children > 0").withColumnRenamed(
        "node", "parent"
    )
    joined = join_salted(edges, internal_nodes, ["parent"], row_id="node", how="left")
    return joined.selectExpr("node", "coalesce(least_parent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent.

    After local path compression a node has at most one parent per batch, so windows stay small.
    """
    with_min_parent = edges.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )
    reparented = with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return reparented.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    Component roots and isolated nodes are omitted from the result.
    """
    parent_edges = _compress_paths_locally(edges.toDF("node", "parent"))
    while not (non_star_nodes := _find_non_star_nodes(parent_edges)).isEmpty():
        parent_edges = _compress_paths_locally(
            _small_star(_large_star(parent_edges, non_star_nodes))
        )
    return parent_edges.toDF("node", "component")
