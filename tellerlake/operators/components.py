"""Connected components of ids that are transitively linked by edges or shared values.

Uses local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local
contractions", 2018): each node merges into the node with the lowest random priority within two
hops. A star or clique contracts in one iteration, and a chain in O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.lookup import lookup_join
from tellerlake.session import materialize


def connected_components(
    nodes: DataFrame, links: DataFrame, id_col: str, via: Sequence[str]
) -> DataFrame:
    """Return each node's ``group_id`` (the smallest id in its component) and ``group_size``.

    Args:
        nodes: One row per node, including isolated nodes.
        links: Pairs of a node id and a non-null value. Nodes that share a value are connected.
        id_col: The bigint id column in both DataFrames.
        via: The columns of ``links`` that make up the value.
    """
    # Connect the n nodes sharing a value to the smallest id: n - 1 edges instead of all pairs.
    hubs = (
        links.groupBy(*via)
        .agg(F.min(id_col).alias("_hub"), F.max(id_col).alias("_last"))
        .filter(F.col("_hub") < F.col("_last"))
        .drop("_last")
    )
    edges = lookup_join(links, hubs, via, "inner", spread_by=id_col).select(
        "_hub", id_col
    )
    return nodes.join(
        components(edges).withColumnRenamed("node", id_col), id_col, "left"
    ).select(
        id_col,
        F.coalesce("group_id", id_col).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` and ``group_size`` for every id that is linked to another.

    Args:
        edges: Two bigint columns, in either order. Self-loops, duplicates and nulls are ignored.
    """
    edges = materialize(_undirected(edges))
    label_maps: list[DataFrame] = []
    while not edges.isEmpty():
        label_maps.append(materialize(_choose_labels(edges, seed=len(label_maps))))
        edges = materialize(_contract(edges, label_maps[-1]))

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        joined = lookup_join(
            label_map, labels.toDF("label", "_later"), "label", spread_by="node"
        )
        labels = materialize(
            joined.select("node", F.coalesce("_later", "label").alias("label"))
        )

    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, "label", "inner", spread_by="node").drop("label")


def _undirected(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash priority within two hops."""

    def hash_priority(node_col: str) -> Column:
        # For a fixed seed this hash is a bijection on the ids, so priorities never tie.
        return F.xxhash64(F.lit(seed), node_col)

    edge_label = F.when(hash_priority("a") < hash_priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    min_priority_label = F.min_by("label", hash_priority("label")).alias("label")
    both_directions = F.array(
        *(
            F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
            for a, b in ("ab", "ba")
        )
    )
    directed_edges = edges.select(F.inline(both_directions), edge_label.alias("label"))
    one_hop_labels = directed_edges.groupBy("neighbour").agg(min_priority_label)
    candidates = lookup_join(
        directed_edges.drop("label"),
        one_hop_labels,
        "neighbour",
        "inner",
        spread_by="node",
    )
    return candidates.groupBy("node").agg(min_priority_label)


def _contract(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    with_label_a = lookup_join(
        edges, label_map.toDF("a", "label_a"), "a", "inner", spread_by="b"
    )
    with_labels = lookup_join(
        with_label_a,
        label_map.toDF("b", "label_b"),
        "b",
        "inner",
        spread_by="a",
        sampled_from=edges,
    )
    return _undirected(with_labels.select("label_a", "label_b"))
