"""Graph algorithms as iterative joins over an edge table `(source, target[, weight])`.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss. Only a few scalars per iteration are collected to the driver, to check for convergence.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.functions import runs
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordering import ROWS_PER_TASK, top_n_per_group
from shelfrank.session import cached, materialize

_PAGERANK_STEPS_PER_PASS = 6
_LINKS_PER_TASK = 2_000_000
_MAX_LOOSE_LEVELS = 16
_EDGES_PER_BLOCK = 400_000
_CLOSEST_TIES, _NODES_PER_NEIGHBOURHOOD = 3, 256


def symmetrize_pairs(
    pairs: DataFrame, first: str = "source", second: str = "target"
) -> DataFrame:
    """Return each row twice: unchanged, and with the `first` and `second` columns swapped."""
    swapped = struct(col(second).alias(first), col(first).alias(second))
    other_cols = [name for name in pairs.columns if name not in (first, second)]
    return pairs.select(inline(array(struct(first, second), swapped)), *other_cols)


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `source_label` and `target_label` from a table of `(node, label)`."""
    for end in ("source", "target"):
        edges = lookup_join(
            edges, labels.select("node", "label").toDF(end, f"{end}_label"), [end]
        )
    return edges


def relabel(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Map each label through `parent_labels` (node to label), keeping unmatched labels."""
    label_mapping = parent_labels.select("node", "label").toDF("label", "coarser")
    joined = lookup_join(labels, label_mapping, ["label"], "left")
    return joined.select("node", coalesce("coarser", "label").alias("label"))


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node ID and the size of its label group."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return lookup_join(labels, groups, ["label"]).select("node", "lowest", "size")


def with_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Add `probability`: the edge weight divided by its source's total outgoing weight."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    return lookup_join(edges, out_weights, ["source"]).select(
        *edges.columns, (col("weight") / col("leaving")).alias("probability")
    )


def _task_count(rows: DataFrame, num_rows: int, rows_per_task: int) -> int:
    """Return the task count for `num_rows` rows, no lower than the default parallelism."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / rows_per_task),
    )


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache partitioned `rows` for a `with` block so iterations do not reshuffle them."""
    with cached(rows):
        # Spark only uses a cache's partitioning once the cache is materialized.
        rows.write.format("noop").mode("append").save()
        yield rows


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` that identifies its connected component.

    Each iteration contracts every node into its lowest-hash neighbour (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020). The graph shrinks by a constant factor
    per iteration regardless of topology, so even a long chain takes only O(log n) iterations.
    """
    mappings: list[DataFrame] = []
    not_self_loop = col("source") != col("target")
    edges = materialize(
        symmetrize_pairs(edges.select("source", "target")).filter(not_self_loop),
        "edges",
    )
    while not edges.isEmpty():
        candidates = edges.select(
            col("source").alias("node"),
            explode(array("source", "target")).alias("label"),
        )
        label_hash = xxhash64("label", lit(len(mappings)))
        mapping = candidates.groupBy("node").agg(
            min_by("label", label_hash).alias("label")
        )
        mappings.append(materialize(mapping, "merger"))
        contracted = with_endpoint_labels(edges, mappings[-1]).select(
            "source_label", "target_label"
        )
        edges = materialize(
            contracted.toDF("source", "target").filter(not_self_loop).distinct(),
            "edges",
        )
    self_labels = nodes.select("node", col("node").alias("label"))
    labels = reduce(
        lambda acc, level: relabel(level, acc), reversed([self_labels, *mappings])
    )
    return materialize(labels, "components")


def multi_source_bfs(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's `depth` from its nearest `origin`; ties use the lowest ID."""
    initial = origins.select("node", lit(0).alias("depth"), col("node").alias("origin"))
    frontier = materialize(initial, "frontier")
    levels = [frontier]
    while not frontier.isEmpty():
        visited = reduce(DataFrame.union, levels)
        if len(levels) > _MAX_LOOSE_LEVELS:
            visited = materialize(visited, "reached")
            levels = [visited]
        frontier = materialize(
            frontier.withColumnRenamed("node", "source")
            .join(edges, "source")
            .groupBy(col("target").alias("node"))
            .agg((F.min("depth") + 1).alias("depth"), F.min("origin").alias("origin"))
            .join(visited, "node", "left_anti"),
            "frontier",
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each node's normalized PageRank as `share`, within a relative `tolerance`.

    Ranks solve `rank = teleport + damping * inflow` up to scale, so dangling nodes need no special
    handling. If another step changes no rank by more than a fraction of `teleport`, every rank is
    within that fraction of its true value.
    """
    # Shard the edges of high-degree nodes and replicate the node's rank to each shard.
    shard_counts = edges.groupBy("source").agg(
        ceil(count("*") / ROWS_PER_TASK).alias("strips")
    )
    nodes = nodes.join(shard_counts.withColumnRenamed("source", "node"), "node", "left")
    nodes = materialize(nodes, "nodes")
    hubs = materialize(
        nodes.filter("strips > 1").selectExpr("node AS source", "strips"), "wide"
    )
    num_shards = coalesce("strips", lit(1))
    # A zero-probability self-loop keeps each node in the result and carries its previous rank.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("probability"),
        lit(0).alias("strip"),
        num_shards.alias("strips"),
        when(col("strips").isNotNull(), 1 - damping)
        .otherwise(1.0)
        .alias("jump_chance"),
    )
    transitions = lookup_join(
        with_transition_probabilities(edges), hubs, ["source"], "left"
    ).select(
        "source",
        "target",
        "probability",
        pmod(xxhash64("target"), num_shards).alias("strip"),
    )
    links = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "links"
    )
    num_partitions = _task_count(links, links.count(), _LINKS_PER_TASK)
    ranks = nodes.select("node", num_shards.alias("strips"), lit(1.0).alias("rank"))
    with _persisted(
        links.repartition(num_partitions, "source", "strip")
    ) as cached_links:
        return _iterate_pagerank(cached_links, ranks, damping, tolerance)


def _iterate_pagerank(
    links: DataFrame, ranks: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Propagate `ranks` along `links` until convergence, without reshuffling `links`."""
    teleport = 1 - damping
    shard_ids = explode(sequence(lit(0), col("strips") - 1)).alias("strip")
    while True:
        for _ in range(_PAGERANK_STEPS_PER_PASS):
            source_ranks = ranks.select(col("node").alias("source"), "rank", shard_ids)
            ranks = (
                links.join(source_ranks.hint("shuffle_hash"), ["source", "strip"])
                .groupBy(col("target").alias("node"))
                .agg(
                    (
                        teleport + damping * F.sum(col("rank") * col("probability"))
                    ).alias("rank"),
                    max_by("rank", "jump_chance").alias("previous"),
                    F.max("jump_chance").alias("jump_chance"),
                    F.max("strips").alias("strips"),
                )
            )
        ranks = materialize(ranks, "ranks")
        max_delta, total_rank, next_teleport = ranks.agg(
            F.max(F.abs(col("rank") - col("previous"))),
            F.sum("rank"),
            avg(col("rank") * col("jump_chance")),
        ).first()
        # Normalizing by the total can double the relative error.
        if total_rank is None or max_delta <= teleport * tolerance / (2 + tolerance):
            return ranks.select("node", (col("rank") / lit(total_rank)).alias("share"))
        teleport = next_teleport


def _partition_graph(nodes: DataFrame, edges: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each `source` in `nodes` to one of `num_blocks` balanced blocks, favouring locality.

    Nodes are clustered by the lowest node hash within two hops along the strongest edges. Strength
    is an edge's share of its target's incoming weight, so that best sellers do not collapse the
    graph into one cluster.
    """
    in_weights = edges.groupBy("target").agg(F.sum("weight").alias("pull"))
    order = [try_divide("weight", "pull").desc(), "target"]
    top_edges = top_n_per_group(
        lookup_join(edges, in_weights, ["target"]), ["source"], order, _CLOSEST_TIES
    )
    neighbours = symmetrize_pairs(top_edges.select("source", "target")).union(
        nodes.select("source", "source")
    )
    neighbours = materialize(neighbours, "ties")
    min_label = F.min("label").alias("label")
    labels = (
        neighbours.withColumn("label", xxhash64("target"))
        .groupBy("source")
        .agg(min_label)
    )
    labels = lookup_join(neighbours, labels.toDF("target", "label"), ["target"])
    labels = materialize(labels.groupBy("source").agg(min_label), "neighbourhoods")
    num_shards = ceil(col("count") / _NODES_PER_NEIGHBOURHOOD)
    salted_hash = xxhash64("label", pmod(xxhash64("source"), num_shards))
    # Choose block IDs that hash to different partitions, so each task processes only one block.
    block_ids = edges.sparkSession.range(32 * num_blocks).groupBy(
        pmod(F.hash("id"), lit(num_blocks))
    )
    block_ids = sorted(block_id for _, block_id in block_ids.min("id").collect())
    block = get(
        lit(block_ids), pmod(salted_hash, lit(len(block_ids))).cast("int")
    ).cast("bigint")
    labels_with_counts = lookup_join(labels, labels.groupBy("label").count(), ["label"])
    return labels_with_counts.select("source", block.alias("block"))


def _aggregate_visits(
    transitions: pa.Table, pushes: pa.Table, threshold: float, latest_pass: int | None
) -> pa.Table:
    """Aggregate one block's `pushes` into expected visits (`amounts`) from `node` to `finishes`.

    Amounts below `threshold` are dropped. If `latest_pass` is set, return only residuals (amounts
    not yet pushed), and only where that iteration could have increased them.
    """
    source, target, prob = (
        transitions[name].to_numpy() for name in ("source", "target", "chance")
    )
    row_idx = runs.owners(pushes["finishes"])
    node = pushes["node"].to_numpy()[row_idx]
    finish = runs.flattened(pushes["finishes"])
    amount = runs.flattened(pushes["amounts"])
    if latest_pass is not None:
        is_new = pushes["pass"].to_numpy()[row_idx] == latest_pass
        edge_mask = np.isin(source, source[np.isin(target, node[is_new])])
        push_mask = np.isin(finish, finish[is_new])
        prob = prob - transitions["is_loop"].to_numpy()
        source = source[edge_mask]
        target = target[edge_mask]
        prob = prob[edge_mask]
        node = node[push_mask]
        finish = finish[push_mask]
        amount = amount[push_mask]

    # Sum in sorted order so floating-point results do not depend on input row order.
    ids = np.unique(np.concatenate([source, finish]))
    is_finish = np.isin(ids, finish)
    edge_order = np.lexsort((prob, target, source))
    push_order = np.lexsort((amount, node))
    source = np.searchsorted(ids, source[edge_order])
    target = target[edge_order]
    prob = prob[edge_order]
    node = node[push_order]
    finish = np.searchsorted(ids, finish[push_order])
    amount = amount[push_order]
    push_offsets = np.searchsorted(node, target)
    lengths = np.searchsorted(node, target, "right") - push_offsets
    results = [(source[:0], amount[:0])]
    for chunk in runs.steps(source, lengths):
        edge_idx, push_idx = runs.expand(push_offsets[chunk], lengths[chunk])
        starts = np.unique(source[chunk][is_finish[source[chunk]]])
        pairs = np.append(
            starts * len(ids) + starts,
            source[chunk][edge_idx] * len(ids) + finish[push_idx],
        )
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        sums = np.bincount(
            pair_idx,
            np.append(np.ones(len(starts)), prob[chunk][edge_idx] * amount[push_idx]),
        )
        keep_mask = sums >= threshold if latest_pass is None else sums > threshold
        results.append((pairs[keep_mask], sums[keep_mask]))
    pairs, sums = map(np.concatenate, zip(*results, strict=True))
    starts, offsets = np.unique(pairs // max(len(ids), 1), return_index=True)
    offsets = pa.array(np.append(offsets, len(pairs)), pa.int32())
    return pa.table(
        {
            "node": ids[starts],
            "finishes": pa.ListArray.from_arrays(
                offsets, ids[pairs % max(len(ids), 1)]
            ),
            "amounts": pa.ListArray.from_arrays(offsets, sums),
        }
    )


def personalized_pagerank(
    edges: DataFrame, stop_prob: float, min_share: float, tolerance: float
) -> DataFrame:
    """Estimate the `share` of walks from `start` ending at `finish`, if it may reach `min_share`.

    A random walk stops with probability `stop_prob` before each step. Reverse push runs from all
    destinations at once, propagating residuals above a threshold (Andersen et al., "Local
    computation of PageRank contributions", WAW 2007). The remaining residuals bound the error of
    every pair, returned or not: shares are too low by at most `tolerance`, and never too high.

    Residuals far outnumber pushes, so they are never shuffled. Nodes are partitioned into blocks,
    each push is sent once to every block with an edge to its node, and each block computes its
    visits from the pushes it has received.
    """
    num_partitions = _task_count(edges, edges.count(), _EDGES_PER_BLOCK)
    nodes = (
        symmetrize_pairs(edges.select("source", "target")).select("source").distinct()
    )
    transition_prob = (col("probability") * (1 - stop_prob)).alias("chance")
    # A zero-probability self-loop lets each node track the amounts it has already pushed.
    transitions = materialize(
        with_transition_probabilities(edges)
        .select("source", "target", transition_prob, lit(False).alias("is_loop"))
        .union(nodes.select("source", "source", lit(0.0), lit(True)))
        .join(_partition_graph(nodes, edges, num_partitions), "source"),
        "moves",
    )
    routes = transitions.groupBy(col("target").alias("node")).agg(
        collect_set("block").alias("to")
    )
    routes = materialize(routes, "routes")
    pending = routes.select(
        "node", array("node").alias("finishes"), array(lit(1.0)).alias("amounts")
    )
    node_type = routes.schema["node"].dataType.simpleString()
    push_batches: list[DataFrame] = []

    with ExitStack() as caches:

        def cache_by_block(rows: DataFrame) -> DataFrame:
            return caches.enter_context(
                _persisted(rows.repartition(num_partitions, "block"))
            )

        def compute_visits(
            threshold: float, latest_pass: int | None = None
        ) -> DataFrame:
            pushes = reduce(DataFrame.union, push_batches).groupBy("block")
            visits = (
                cached_transitions.groupBy("block")
                .cogroup(pushes)
                .applyInArrow(
                    lambda left, right: _aggregate_visits(
                        left, right, threshold, latest_pass
                    ),
                    f"node {node_type}, finishes array<{node_type}>, amounts array<double>",
                )
            )
            return materialize(visits, "visits")

        cached_transitions = cache_by_block(transitions)
        while not push_batches or not pending.isEmpty():
            routed = pending.join(routes, "node").select(
                *pending.columns, explode("to").alias("block")
            )
            push_batches.append(
                cache_by_block(routed.withColumn("pass", lit(len(push_batches))))
            )
            pending = compute_visits(tolerance / (1 - stop_prob), len(push_batches) - 1)
        visits = compute_visits((min_share - tolerance) / stop_prob)
    return visits.select("node", inline(arrays_zip("finishes", "amounts"))).select(
        col("node").alias("start"),
        col("finishes").alias("finish"),
        F.round(col("amounts") * stop_prob, 9).alias("share"),
    )
