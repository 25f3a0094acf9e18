"""Modularity-based community detection using a parallel variant of the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Weights are integers
and each sweep's active nodes are selected by hash, so results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from shelfrank.operators.graph import (
    connected_components,
    relabel,
    with_endpoint_labels,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import first_per_group
from shelfrank.session import materialize

# Only this many nodes in ten may move per sweep. Moving all at once would make labels oscillate.
_ACTIVE_NODE_TENTHS = 6


def _run_local_moves(
    edges: DataFrame, labels: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Move each active node to the neighbouring community with the highest modularity gain."""
    is_active = pmod(xxhash64("source", lit(sweep)), lit(10)) < _ACTIVE_NODE_TENTHS
    neighbour_weights = (
        edges.filter(is_active & (col("source") != col("target")))
        .join(labels.withColumnRenamed("node", "target").drop("degree"), "target")
        .select(
            col("source").alias("node"),
            "label",
            "degree",
            "weight",
            lit(0).alias("own"),
        )
    )
    candidates = (
        neighbour_weights.unionByName(
            labels.withColumns({"weight": lit(0), "own": col("degree")})
        )
        .groupBy("node", "degree", "label")
        .agg(F.sum("weight").alias("weight"), F.sum("own").alias("own"))
    )
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    gain = col("weight") - (col("volume") - col("own")) / total_weight * col("degree")
    best_moves = first_per_group(
        lookup_join(candidates, volumes, ["label"]),
        ["node"],
        [gain.desc(), desc("own"), "label"],
    )
    return materialize(best_moves.select("node", "label", "degree"), "sweep")


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into one node, with its internal edge weight as a self-loop."""
    merged = (
        with_endpoint_labels(edges, labels)
        .groupBy("source_label", "target_label")
        .sum("weight")
    )
    return materialize(merged.toDF("source", "target", "weight"), "contracted")


def _compute_modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute modularity, treating each node in `edges` as its own community."""
    internal_weight = F.sum(
        when(col("source") == col("target"), col("weight")).otherwise(0)
    )
    terms = edges.groupBy("source").agg(
        (internal_weight / total_weight - (F.sum("weight") / total_weight) ** 2).alias(
            "q"
        )
    )
    # Sum as decimals so the result does not depend on aggregation order.
    return float(terms.agg(F.sum(col("q").cast("decimal(20, 18)"))).first()[0])


def detect_communities(
    edges: DataFrame, sweeps: int = 5, least_gain: float = 0.03
) -> DataFrame:
    """Assign a community `label` to each `node`. Weighted edges must be listed in both directions.

    Each level runs `sweeps` rounds of local moves, and levels are added while modularity improves
    by at least `least_gain`. Every community is connected, and the modularity is never negative.
    """
    if least_gain <= 0:
        raise ValueError("least_gain must be positive")
    edges = materialize(edges, "edges")
    nodes = edges.select(col("source").alias("node")).distinct()
    labels = nodes.withColumn("label", col("node"))
    total_weight = edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return labels

    graph = edges
    modularity = _compute_modularity(edges, total_weight)
    sweep = 0
    gain = least_gain
    while gain >= least_gain:
        degrees = graph.groupBy("source").agg(F.sum("weight").alias("degree"))
        edges_with_degree = materialize(
            lookup_join(graph, degrees, ["source"]), "level"
        )
        level_labels = degrees.select(
            col("source").alias("node"), col("source").alias("label"), "degree"
        )
        for _ in range(sweeps):
            sweep += 1
            level_labels = _run_local_moves(
                edges_with_degree, level_labels, total_weight, sweep
            )
        graph = _contract_graph(graph, level_labels)
        gain = _compute_modularity(graph, total_weight) - modularity
        if gain > 0:
            labels = relabel(labels, level_labels)
            modularity = modularity + gain

    # Splitting a disconnected community can only increase modularity. The fallback is the connected
    # components of the whole graph, whose modularity is never negative.
    if modularity > 0:
        edges = with_endpoint_labels(edges, materialize(labels, "communities"))
        edges = edges.filter(col("source_label") == col("target_label"))
    return connected_components(nodes, edges.filter(col("source") < col("target")))
