"""Pairwise comparison within candidate groups of any size, one bounded tile per UDF call.

Each group is hash-partitioned into blocks. A tile compares either one block with itself or two
blocks with each other. Members with the same ``label`` are already in the same connected component
and are not compared. Tiles never materialise their pairs: each returns at most one row per
member.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.llm.odd_sketch import Similarity, sketch_distances, sketch_matrix
from deckstrata.operators.skew import lookup_join
from deckstrata.session import get_shuffle_partitions

TILE_COLUMNS = ("leader", "first_block", "second_block")


def assign_tiles(
    members_df: DataFrame, block_fraction: Column, groups: int
) -> DataFrame:
    """Replicate each member to every tile that compares it within its ``leader`` group.

    ``block_fraction`` is the fraction of a block that a member occupies. Members flagged
    ``is_major`` share a label, so they go into separate blocks that are not paired with each other.
    The tile count is therefore linear for a large group where few members have a different label.
    """
    block_counts_df = members_df.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("is_major"), 0).otherwise(block_fraction))).alias(
            "minor_blocks"
        ),
        F.ceil(F.sum(F.when(F.col("is_major"), block_fraction).otherwise(0))).alias(
            "major_blocks"
        ),
    )
    block_expr = """IF(is_major, minor_blocks + pmod(xxhash64(node), major_blocks),
                            pmod(xxhash64(node), minor_blocks))"""
    partner_expr = (
        "explode(sequence(0, minor_blocks + IF(is_major, 0, major_blocks) - 1))"
    )
    return (
        lookup_join(
            members_df, block_counts_df.filter("minor_blocks > 0"), "leader", groups
        )
        .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
        .selectExpr(
            *members_df.columns,
            "block",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
    )


def filter_by_sketch(tiles_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``leader`` and ``node`` of members whose sketch is close to one with another label."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for member, neighbours in _close_pairs(
            tile, tile["label"].to_numpy(), similarity
        ):
            is_candidate[member] = is_candidate[neighbours] = True
        return tile.select(["leader", "node"]).filter(is_candidate)

    return _apply_per_tile(tiles_df, find_candidates, "leader long, node long")


def verify_similar_pairs(tiles_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``src``, ``dst``) between labels transitively connected by similar texts.

    Exact Jaccard similarity is computed on the full shingle sets of pairs that pass the sketch
    filter and are not already connected.
    """
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()

    def merge_components(tile: pa.Table) -> pa.Table:
        original_labels = tile["label"].to_numpy()
        labels = original_labels.copy()
        texts = tile["text"]
        shingles = cache(lambda member: similarity.shingles(texts[member].as_py()))
        for i, neighbours in _close_pairs(tile, labels, similarity):
            left = shingles(i)
            for j in neighbours.tolist():
                if labels[i] != labels[j]:
                    shared = len(left & shingles(j))
                    if denominator * shared >= numerator * (
                        len(left) + len(shingles(j)) - shared
                    ):
                        min_label, max_label = sorted((labels[i], labels[j]))
                        labels[labels == max_label] = min_label
        return pa.table({"src": original_labels, "dst": labels}).filter(
            original_labels != labels
        )

    return _apply_per_tile(tiles_df, merge_components, "src long, dst long")


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Tiles are small but CPU-heavy. An explicit partition count stops AQE from coalescing by size.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *TILE_COLUMNS
    )
    return partitioned_df.groupBy(*TILE_COLUMNS).applyInArrow(func, schema).distinct()


def _close_pairs(
    tile: pa.Table, labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield members with their neighbours that pass the sketch filter, nearest first.

    ``labels`` is re-read for each member, so the caller may merge labels during iteration.
    """
    sketches = sketch_matrix(tile["sketch"].to_pylist())
    limit = similarity.max_sketch_distance
    blocks, first, second = (
        tile[name].to_numpy() for name in ("block", *TILE_COLUMNS[1:])
    )
    second_members = np.flatnonzero(blocks == second)
    for position, member in enumerate(np.flatnonzero(blocks == first).tolist()):
        candidates = (
            second_members[position + 1 :] if first[0] == second[0] else second_members
        )
        candidates = candidates[labels[candidates] != labels[member]]
        distances = sketch_distances(sketches[member], sketches[candidates])
        if len(matches := np.flatnonzero(distances <= limit)):
            yield member, candidates[matches[np.argsort(distances[matches])]]
