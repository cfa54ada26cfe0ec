"""Near-duplicate detection with MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute signatures in the scan stage and collapse exact duplicates into one node.
2. Make the smallest node in each LSH bucket its leader, and merge all buckets with the same leader
   into one candidate group. A pair that shares twenty bands is then still compared about once.
3. Fetch texts for candidates only. Compare each group in blocks of bounded size, replicating the
   leader to every block. This fully resolves single-block groups and connects most of a very large
   group of near duplicates in linear time.
4. In multi-block groups, compare the still unconnected members across blocks. Filter by sketch
   first to prune the many texts that only share a passage, then verify the rest on their texts.

Group sizes are not capped, and candidate pairs are never materialized. The cost of step 4 is
proportional to the group size times its unconnected members, spread over as many tasks as needed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.columns import sha256, text_or_empty
from deckstrata.llm.odd_sketch import SIGNATURE_TYPE, Similarity
from deckstrata.llm.tasks import make_text_udf
from deckstrata.llm.tiles import verify_similar_pairs, assign_tiles, filter_by_sketch
from deckstrata.operators.graph import label_connected_components
from deckstrata.operators.sieve import sparse_lookup_join, prefilter_by_keys
from deckstrata.operators.skew import join_many_to_one, lookup_join, with_group_totals
from deckstrata.sources.scratch import Stored, store


class BlockSize(NamedTuple):
    """Block capacity: in texts and shingles for text blocks, in sketches for sketch-only blocks."""

    texts: int = 500
    shingles: int = 250_000
    sketches: int = 4000


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of similar texts. All rows
    with that id are kept. Null ids rank last; if a component has only null ids, all its rows are
    kept. Null, empty and whitespace-only texts never match. Other columns are ignored. Empty input
    gives an empty result.
    """
    texts = _hash_texts(docs, id_column, text_column)
    signatures = store(_compute_signatures(texts, similarity)).rows
    components = _find_duplicate_components(texts, signatures, similarity, block_size)
    doc_keys = signatures.select("doc_id", "name", "n_shingles")
    return lookup_join(
        doc_keys, components.rows, "name", components.row_count, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "first_id IS NULL OR doc_id <=> first_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_size: BlockSize = BlockSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged.

    Rows with no exact duplicate or candidate match pass through the scan stage without a shuffle.
    """
    texts = _hash_texts(docs, id_column, text_column)
    components = _find_duplicate_components(
        texts, _compute_signatures(texts, similarity), similarity, block_size
    )
    return (
        sparse_lookup_join(
            texts.drop("text"), components.rows, "name", components.row_count, "left"
        )
        .filter("first_id IS NULL OR doc_id <=> first_id")
        .select("document.*")
    )


def _hash_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column)
    return docs.select(
        column(id_column).alias("doc_id"),
        text.alias("text"),
        sha256(text).alias("name"),
        F.struct("*").alias("document"),
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    signature = make_text_udf(similarity.sign, SIGNATURE_TYPE)(F.col("text"))
    return texts.withColumn("signature", signature).select(
        "doc_id", "name", "signature.*"
    )


def _find_duplicate_components(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: Similarity,
    block_size: BlockSize,
) -> Stored:
    """Return ``name`` (text hash) and component ``first_id`` for duplicate or candidate texts."""
    load = F.greatest(
        F.col("n_shingles") / block_size.shingles, F.lit(1 / block_size.texts)
    )
    nodes = store(
        signatures.groupBy("name")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(
                F.any_value(name).alias(name)
                for name in ("n_shingles", "bands", "sketch")
            ),
        )
        .filter("n_shingles > 0")
        .withColumns(
            {"node": F.monotonically_increasing_id(), "load": F.least(load, F.lit(1.0))}
        )
    )
    members = store(_find_candidate_groups(nodes.rows))
    candidates = store(_join_candidate_texts(nodes.rows, members, texts))
    labels = _label_components(members.rows, candidates, similarity, block_size)

    candidate_ids = candidates.rows.select(
        "node", "name", F.col("first_id").alias("own_id")
    )
    near_components = with_group_totals(
        lookup_join(candidate_ids, labels, "node", candidates.row_count),
        ["label"],
        [F.min("own_id").alias("first_id")],
    )
    combined = near_components.select("name", "first_id").union(
        nodes.rows.filter("copies > 1").select("name", "first_id")
    )
    components = store(
        combined.groupBy("name").agg(F.min("first_id").alias("first_id"))
    )
    for intermediate in (nodes, members, candidates):
        intermediate.release()
    return components


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``leader`` and ``node`` for multi-node buckets, at most one row per node and band."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = store(
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    prefiltered = prefilter_by_keys(
        buckets, leaders.rows, "bucket", leaders.row_count
    ).possible
    joined = join_many_to_one(prefiltered, leaders.rows.hint("merge"), "bucket")
    return joined.select("leader", "node").distinct()


def _join_candidate_texts(
    nodes: DataFrame, members: Stored, texts: DataFrame
) -> DataFrame:
    """Return the nodes that belong to a candidate group, joined with their texts."""
    node_attrs = nodes.select("node", "name", "first_id", "load", "sketch")
    candidates = store(
        lookup_join(
            node_attrs,
            members.rows.select("node"),
            "node",
            members.row_count,
            "left_semi",
        )
    )
    encoded = texts.select("name", F.col("text").cast("binary"))
    prefiltered = prefilter_by_keys(
        encoded, candidates.rows, "name", candidates.row_count
    ).possible
    return prefiltered.dropDuplicates(["name"]).join(
        candidates.rows.hint("merge"), "name"
    )


def _label_components(
    members: DataFrame,
    candidates: Stored,
    similarity: Similarity,
    block_size: BlockSize,
) -> DataFrame:
    """Assign each candidate ``node`` a ``label`` that identifies its connected component."""

    def join_attrs(df: DataFrame, *cols: str) -> DataFrame:
        return df.join(candidates.rows.select("node", *cols).hint("merge"), "node")

    def relabel(labels: DataFrame, edges: DataFrame) -> DataFrame:
        merged = label_connected_components(edges).toDF("label", "merged")
        joined = lookup_join(labels, merged, "label", candidates.row_count, "left")
        return store(joined.selectExpr("node", "coalesce(merged, label) AS label")).rows

    member_loads = lookup_join(
        members, candidates.rows.select("node", "load"), "node", candidates.row_count
    )
    large_groups = store(
        member_loads.groupBy("leader")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 1")
    )
    # Hash on the leader too, so each group is partitioned differently and blocks connect across
    # groups even if a leader is not similar to its members.
    block_expr = """explode(CASE WHEN blocks IS NULL THEN array(0L)
                                 WHEN node = leader THEN sequence(0, blocks - 1)
                                 ELSE array(pmod(xxhash64(leader, node), blocks)) END)"""
    block_members = (
        lookup_join(
            members, large_groups.rows, "leader", large_groups.row_count, "left"
        )
        .selectExpr("leader", "node", "node AS label", f"{block_expr} AS block")
        .withColumns({"first_block": F.col("block"), "second_block": F.col("block")})
    )
    labels = relabel(
        candidates.rows.selectExpr("node", "node AS label"),
        verify_similar_pairs(join_attrs(block_members, "sketch", "text"), similarity),
    )
    if not large_groups.row_count:
        return labels

    group_members = lookup_join(
        member_loads, large_groups.rows, "leader", large_groups.row_count, "left_semi"
    )
    group_members = store(
        _with_majority_flag(
            lookup_join(group_members, labels, "node", candidates.row_count),
            large_groups,
        )
    ).rows
    sketch_tiles = assign_tiles(
        group_members, F.lit(1 / block_size.sketches), large_groups.row_count
    )
    sketch_matches = store(
        group_members.join(
            filter_by_sketch(join_attrs(sketch_tiles, "sketch"), similarity),
            ["leader", "node"],
        )
    )
    if not sketch_matches.row_count:
        return labels
    text_tiles = assign_tiles(
        sketch_matches.rows, F.col("load"), large_groups.row_count
    )
    return relabel(
        labels,
        verify_similar_pairs(join_attrs(text_tiles, "sketch", "text"), similarity),
    )


def _with_majority_flag(members: DataFrame, large_groups: Stored) -> DataFrame:
    """Add ``is_major``: whether a member has the most frequent label in its group."""
    label_counts = members.groupBy("leader", "label").agg(F.count("*").alias("size"))
    top_labels = label_counts.groupBy("leader").agg(
        F.expr("max_by(label, (size, label)) AS major")
    )
    joined = lookup_join(members, top_labels, "leader", large_groups.row_count)
    return joined.withColumn("is_major", F.expr("label = major")).drop("major")
