"""Iterative graph algorithms on edge lists with columns ``source`` and ``target``.

Each checkpoints its iterations to shared scratch space, so a lost executor costs at most the
iteration in progress. Every join can be split to handle skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from notegauge.operators.skew import join_salted, join_splittable
from notegauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Random walk steps between checkpoints. They share one query plan and one shuffle of the edges.
_CHECKPOINT_INTERVAL = 4
# Contraction rounds per hash seed. Under a fixed ordering, any star graph collapses in two rounds.
_CONTRACTIONS_PER_HASH = 4


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("new_label"))
    labelled = join_splittable(df, mapping, [column], "left")
    return labelled.withColumn(column, coalesce("new_label", column)).drop("new_label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` that has an edge.

    Every node is merged into its neighbour with the lowest hash, itself included, and the merged
    nodes form the next graph. Graphs shrink geometrically whatever their shape, so even a long
    chain takes few iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("source", "target"))
    while True:
        seed = lit(len(mappings) // _CONTRACTIONS_PER_HASH)
        min_hash_node = when(
            xxhash64(seed, "source") < xxhash64(seed, "target"), col("source")
        ).otherwise(col("target"))
        mapping = materialize(
            edges.select(
                explode(array("source", "target")).alias("node"),
                min_hash_node.alias("first"),
            )
            .groupBy("node")
            .agg(min_by("first", xxhash64(seed, "first")).alias("label"))
        )
        mappings.append(mapping)
        edges, edge_count = materialize_with_count(
            relabel(relabel(edges, "source", mapping), "target", mapping)
            .filter(col("source") != col("target"))
            .select(
                least("source", "target").alias("source"),
                greatest("source", "target").alias("target"),
            )
            .distinct()
        )
        if not edge_count:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "label", labels)
    return labels


def _min_hash_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Find the reachable node with the lowest hash (``first``) for each ``way`` and ``node``.

    Each node receives messages from its successors and from its current minimum, so updates cross
    long paths quickly (pointer jumping).
    """
    endpoints = edges.select(
        "way", explode(array("source", "target")).alias("node"), "target"
    )
    ranked = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))
        for column in ("node", "target")
    ]
    state = materialize(
        endpoints.groupBy("way", "node").agg(F.min(least(*ranked)).alias("first"))
    )
    changed = True
    while changed:
        shortcuts = state.select("way", "node", "first.node")
        messages = join_splittable(
            edges.select("way", "source", "target").union(shortcuts),
            state.select("way", col("node").alias("target"), "first"),
            ["way", "target"],
        ).select("way", col("source").alias("node"), "first")
        state, changed = materialize_with_metric(
            messages.unionByName(
                state.withColumn("before", col("first")), allowMissingColumns=True
            )
            .groupBy("way", "node")
            .agg(F.min("first").alias("first"), F.min("before").alias("before")),
            count_if(col("first") != col("before")),
        )
    return state


def cycle_labels(edges: DataFrame) -> DataFrame:
    """Return the strongly connected component ``label`` of each ``node`` on a cycle.

    Nodes in one component share the same lowest-hash descendant and ancestor. If those two are the
    same node, it labels the component. Edges between nodes that differ in either lie on no cycle
    and are dropped, and the remaining graph is processed again with a new hash seed. Some nodes
    that are not on a cycle get their own label.
    """
    edges = edges.select("source", "target").filter(col("source") != col("target"))
    labels = edges.toDF("node", "label").limit(0)
    for seed in count():
        with_incoming = edges.select(col("target").alias("source")).distinct()
        with_outgoing = edges.select(col("source").alias("target")).distinct()
        trimmed = join_splittable(edges, with_incoming, ["source"], "left_semi")
        edges, edge_count = materialize_with_count(
            join_splittable(trimmed, with_outgoing, ["target"], "left_semi").select(
                "source", "target"
            )
        )
        if not edge_count:
            break
        forward = edges.withColumn("way", lit("forward"))
        bidirectional = forward.union(edges.select("target", "source", lit("backward")))
        min_nodes = [
            F.max(when(col("way") == direction, col("first.node"))).alias(direction)
            for direction in ("forward", "backward")
        ]
        signatures = (
            _min_hash_reachable_nodes(bidirectional, seed)
            .groupBy("node")
            .agg(struct(*min_nodes).alias("mark"))
        )
        is_resolved = col("mark.forward") == col("mark.backward")
        labels = labels.union(
            signatures.filter(is_resolved).select("node", "mark.forward")
        )
        unresolved = signatures.filter(~is_resolved)
        edges = join_splittable(edges, unresolved.toDF("source", "mark"), ["source"])
        edges = join_splittable(
            edges, unresolved.toDF("target", "mark"), ["target", "mark"]
        )
        edges, edge_count = materialize_with_count(edges.drop("mark"))
        if not edge_count:
            break
    return labels


def transitive_closure(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return all pairs of distinct nodes with a path from ``source`` to ``target`` in each group.

    The maximum path length doubles with each iteration. Only the longest paths are extended, so
    every shortest path is built once.
    """
    path_keys = [*group_keys, "source", "target"]
    is_self_loop = col("source") == col("target")
    direct = (
        edges.select(path_keys)
        .filter(~is_self_loop)
        .distinct()
        .withColumn("steps", lit(1))
    )
    paths, max_length = materialize_with_metric(direct, F.max("steps"))
    search_depth = 1
    while max_length == search_depth:
        prefixes = paths.filter(col("steps") == search_depth).select(
            *group_keys, "source", col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("source", "via")
        extended = join_splittable(prefixes, suffixes, [*group_keys, "via"]).select(
            *path_keys, (col("steps") + search_depth).alias("steps")
        )
        paths, max_length = materialize_with_metric(
            paths.unionByName(extended.filter(~is_self_loop))
            .groupBy(path_keys)
            .agg(F.min("steps").alias("steps")),
            F.max("steps"),
        )
        search_depth *= 2
    return paths.select(path_keys)


def _propagate_rank_mass(
    nodes: DataFrame, edges: DataFrame, graph_col: str, steps: int, damping: float
) -> DataFrame:
    """Compute the ``mass`` at each node after each ``step``, starting from one unit per node."""
    edge_weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(join_splittable(edges, edge_weights, ["source"]))
    current = nodes.select(
        graph_col, "node", lit(0).alias("step"), lit(1.0).alias("mass")
    )
    checkpoints, pending = [current], []
    for step in range(1, steps + 1):
        source_mass = current.select(col("node").alias("source"), "mass")
        current = (
            join_splittable(weighted_edges, source_mass, ["source"])
            .groupBy(graph_col, col("target").alias("node"))
            .agg(
                lit(step).alias("step"), F.sum(col("mass") * col("share")).alias("mass")
            )
            .filter(col("node").isNotNull())
        )
        pending.append(current)
        if len(pending) == _CHECKPOINT_INTERVAL or step == steps:
            checkpoints.append(materialize(reduce(DataFrame.unionByName, pending)))
            current = checkpoints[-1].filter(col("step") == step)
            pending = []
    return reduce(DataFrame.unionByName, checkpoints)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    graph_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``node`` and ``score`` after exactly ``iterations`` PageRank iterations.

    ``graph_col`` identifies separate graphs; in each, scores start uniform and sum to 1. A dangling
    node (one without outgoing edges) distributes its score among all nodes of its graph.

    Each iteration gives every node of a graph the same teleport mass, and the rest flows along
    edges. The score is therefore a weighted sum of the masses that walks of 0, 1, 2, ... steps
    bring to the node. Walks depend only on the edges, and the weights follow from their totals,
    because scores sum to 1. The per-graph totals are thus joined only once, which avoids a hot key
    in every iteration.
    """
    walks = _propagate_rank_mass(nodes, edges, graph_col, iterations, damping)
    totals = walks.groupBy(graph_col, "step").agg(F.sum("mass").alias("mass"))
    mass_by_step = map_from_entries(collect_list(struct("step", "mass")))

    def update_weights(weights: Column, _: Column) -> Column:
        propagated = transform(
            weights, lambda weight, k: weight * col("total_at")[k + 1]
        )
        flow = aggregate(array_compact(propagated), lit(0.0), lambda acc, x: acc + x)
        return array_prepend(weights, (1 - flow) / col("total_at")[0])

    empty_weights = array().cast("array<double>")
    weights = (
        totals.groupBy(graph_col)
        .agg(mass_by_step.alias("total_at"))
        .select(
            graph_col,
            aggregate(
                sequence(lit(0), lit(iterations)), empty_weights, update_weights
            ).alias("weights"),
        )
    )
    return (
        join_salted(walks, weights, [graph_col], spread_by="node")
        .groupBy("node")
        .agg(F.sum(col("mass") * col("weights")[col("step")]).alias("score"))
    )
