"""Reachability, connected components and cycle detection for directed graphs with integer nodes.

Edges are distinct ``(src, dst)`` rows. Every algorithm iterates to convergence, with no depth
limit. Each iteration is checkpointed to shared storage, so losing an executor costs at most one
iteration, and each join either broadcasts a size-checked side or splits its hot keys.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.skew import (
    is_broadcastable,
    join_many_to_many,
    lookup_join,
    with_group_totals,
)
from deckstrata.sources.scratch import Stored, store

# Trimming continues while each iteration removes at least this fraction of the edges.
WORTHWHILE_TRIM = 0.1


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for each pair linked by a non-empty path.

    Each iteration extends only the frontier (the pairs at the greatest distance so far) by known
    paths of up to ``stride`` hops. The stride doubles unless the frontier grows, so a chain of n
    edges takes about log n iterations. It resets to one hop when the frontier grows, because long
    strides would then generate many duplicate pairs.
    """
    passes = [store(edges.withColumn("hops", F.lit(1)), marked=F.lit(True))]
    depth = stride = 1
    while frontier_count := passes[-1].marked_count:
        new_pairs = _pairs_beyond(passes, depth, stride)
        depth += stride
        passes.append(store(new_pairs, marked=F.col("hops") == depth))
        stride = 2 * stride if passes[-1].marked_count <= frontier_count else 1
    return _union_passes(passes)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return weakly connected components: ``node``, ``group_id`` (min node) and ``group_size``."""
    return _assign_component_ids(label_connected_components(edges))


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label``: an arbitrary representative node of its component.

    The graph is contracted until no edges remain. Each iteration keeps a fraction of the nodes,
    regardless of the graph's diameter (based on Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Labels are then propagated through the merges in reverse order.
    """
    remaining = store(edges)
    merges: list[Stored] = []
    while remaining.row_count or not merges:
        merge = _merge_neighbours(remaining.rows, seed=len(merges))
        merges.append(merge)
        contracted = _join_endpoints(
            remaining.rows, merge.rows, merge.row_count
        ).selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        remaining = _replace(
            remaining, store(contracted.filter("src != dst").distinct())
        )

    labels = merges[-1].rows
    for later, earlier in pairwise(reversed(merges)):
        lookup = labels.selectExpr("node AS label", "label AS next_label")
        labels = lookup_join(
            earlier.rows, lookup, "label", later.row_count, "left"
        ).selectExpr("node", "coalesce(next_label, label) AS label")
    return labels


def loops(edges: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, grouped into strongly connected components.

    The result has ``node``, ``has_self_edge``, ``group_id`` (the smallest node) and ``group_size``.

    After trimming sources and sinks, each node is labelled with its minimum-hash descendant and
    ancestor. If the two match, the node is in that node's component; an edge whose endpoints have
    different labels is not on any cycle. Unresolved edges are processed again with a new hash
    seed. Node pairs within a component are never enumerated.
    """
    graph = store(edges, marked=F.expr("src != dst"))
    # A node with a self-loop is always on a cycle, so it is included without a label.
    members = graph.rows.filter("src = dst").selectExpr("src AS node", "NULL AS label")
    unresolved = graph.rows.filter("src != dst")
    unresolved_count = graph.marked_count
    seed = 0
    while (
        unresolved_count
        and (trimmed := _trim_edges(unresolved, unresolved_count)).row_count
    ):
        min_labels = _find_min_reachable(trimmed.rows, seed)
        candidates = store(
            _join_endpoints(
                trimmed.rows, min_labels.rows.drop("changed"), min_labels.row_count
            )
            .filter("src_ahead = dst_ahead AND src_behind = dst_behind")
            .selectExpr(
                "src", "dst", "IF(src_ahead = src_behind, src_ahead, NULL) AS label"
            ),
            marked=F.col("label").isNull(),
        )
        min_labels.release()
        trimmed.release()
        members = members.union(
            candidates.rows.filter("label IS NOT NULL").select("src", "label")
        )
        unresolved = candidates.rows.filter("label IS NULL").drop("label")
        unresolved_count = candidates.marked_count
        seed += 1

    labels = members.groupBy("node").agg(
        F.expr("coalesce(max(label), node) AS label"),
        F.expr("bool_or(label IS NULL) AS has_self_edge"),
    )
    return _assign_component_ids(labels)


def _pairs_beyond(passes: Sequence[Stored], depth: int, stride: int) -> DataFrame:
    """Return the pairs whose distance is above ``depth`` and at most ``depth + stride`` hops."""
    known = _union_passes(passes)
    frontier = (
        passes[-1].rows.filter(F.col("hops") == depth).selectExpr("src", "dst AS via")
    )
    extensions = known.filter(F.col("hops") <= stride).selectExpr(
        "src AS via", "dst", "hops"
    )
    if is_broadcastable(passes[-1].marked_count):
        # Shuffle only the rows that match the frontier. A few rows can fan out into very many, so
        # repartition them by destination before the join.
        frontier = F.broadcast(frontier)
        parallelism = known.sparkSession.sparkContext.defaultParallelism
        known = known.join(frontier, "src", "left_semi")
        extensions = extensions.join(frontier, "via", "left_semi").repartition(
            parallelism, "dst"
        )
        paths = extensions.join(frontier, "via")
    else:
        paths = join_many_to_many(frontier, extensions, "via")
        sources = store(frontier.select("src").distinct())
        if is_broadcastable(sources.row_count):
            known = known.join(F.broadcast(sources.rows), "src", "left_semi")
    shortest = paths.groupBy("src", "dst").agg((F.min("hops") + depth).alias("hops"))
    is_small = is_broadcastable(sum(stored.row_count for stored in passes))
    return shortest.join(
        known.hint("broadcast" if is_small else "merge"), ["src", "dst"], "anti"
    )


def _union_passes(passes: Sequence[Stored]) -> DataFrame:
    return reduce(DataFrame.unionByName, (stored.rows for stored in passes))


def _merge_neighbours(edges: DataFrame, seed: int) -> Stored:
    """Assign each ``node`` a contraction ``label`` shared only with nodes in the same component.

    Each node picks its minimum-hash neighbour and is labelled by the edge that neighbour picked
    in turn. The leaves of a hub have only one neighbour, so they all merge in one iteration.
    """
    pick = f"coalesce({_min_by_hash_sql('other', seed)} FILTER (WHERE other != node), node) AS pick"
    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    picks = store(neighbours.groupBy("node").agg(F.expr(pick)))
    next_picks = picks.rows.selectExpr("node AS pick", "pick AS next_pick")
    joined = lookup_join(picks.rows, next_picks, "pick", picks.row_count)
    return _replace(
        picks, store(joined.selectExpr("node", "least(pick, next_pick) AS label"))
    )


def _trim_edges(edges: DataFrame, edge_count: int) -> Stored:
    """Iteratively remove the edges of nodes that have no incoming or no outgoing edges."""
    trimmed = _drop_dead_ends(edges, edge_count)
    while 0 < trimmed.row_count <= (1 - WORTHWHILE_TRIM) * edge_count:
        edge_count = trimmed.row_count
        trimmed = _replace(trimmed, _drop_dead_ends(trimmed.rows, edge_count))
    return trimmed


def _drop_dead_ends(edges: DataFrame, edge_count: int) -> Stored:
    internal_nodes = (
        edges.selectExpr("posexplode(array(src, dst)) AS (end, node)")
        .groupBy("node")
        .agg(F.expr("min(end) != max(end) AS is_passable"))
        .filter("is_passable")
        .select("node")
    )
    # Every internal node has an outgoing edge, so the edge count bounds the node count.
    return store(_join_endpoints(edges, internal_nodes, edge_count))


def _find_min_reachable(edges: DataFrame, seed: int) -> Stored:
    """Find the minimum-hash descendant (``ahead``) and ancestor (``behind``) of each ``node``.

    A node counts as its own descendant and ancestor. Labels propagate both from neighbours and
    from the nodes that the current labels point to (pointer jumping), which speeds up long chains.
    """
    neighbour_links = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, via, is_ahead)",
        "false AS is_own_mark",
    )
    nodes = neighbour_links.select("node").distinct()
    labels = store(
        nodes.selectExpr("node", "node AS ahead", "node AS behind"), marked=F.lit(True)
    )
    while labels.marked_count:
        label_links = labels.rows.selectExpr(
            "node",
            "stack(2, ahead, true, behind, false) AS (via, is_ahead)",
            "true AS is_own_mark",
        )
        messages = lookup_join(
            neighbour_links.unionByName(label_links),
            labels.rows.selectExpr("node AS via", "ahead", "behind"),
            "via",
            labels.row_count,
        )
        updated = messages.groupBy("node").agg(
            F.expr(
                f"{_min_by_hash_sql('ahead', seed)} FILTER (WHERE is_ahead) AS ahead"
            ),
            F.expr(
                f"{_min_by_hash_sql('behind', seed)} FILTER (WHERE NOT is_ahead) AS behind"
            ),
            F.expr("max(via) FILTER (WHERE is_own_mark AND is_ahead) AS was_ahead"),
            F.expr(
                "max(via) FILTER (WHERE is_own_mark AND NOT is_ahead) AS was_behind"
            ),
        )
        flagged = updated.selectExpr(
            "node",
            "ahead",
            "behind",
            "ahead != was_ahead OR behind != was_behind AS changed",
        )
        labels = _replace(labels, store(flagged, marked=F.col("changed")))
    return labels


def _min_by_hash_sql(node: str, seed: int) -> str:
    return f"min_by({node}, xxhash64({seed}, {node}))"


def _join_endpoints(edges: DataFrame, nodes: DataFrame, node_count: int) -> DataFrame:
    """Inner-join ``nodes`` to both endpoints, adding ``src_<name>`` and ``dst_<name>`` columns."""
    joined = edges
    for end in ("src", "dst"):
        lookup = nodes.toDF(
            *(end if name == "node" else f"{end}_{name}" for name in nodes.columns)
        )
        joined = lookup_join(joined, lookup, end, node_count, measured=edges)
    return joined


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    aggs = [F.min("node").alias("group_id"), F.count("*").alias("group_size")]
    return with_group_totals(labels, ["label"], aggs).drop("label")


def _replace(old: Stored, new: Stored) -> Stored:
    old.release()
    return new
