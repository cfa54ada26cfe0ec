"""Exact deduplication with skew-safe aggregation, using only DataFrame functions.

Duplicates are aggregated in three stages: within each input partition, per salted digest, and
across all salts. The full text is part of the grouping key at every stage, so the digest only
affects data distribution and hash collisions never merge different texts.

The number of salts for a digest is about the square root of its row count, which keeps both
post-shuffle aggregations small. Rare digests are not salted and skip the last stage. A text whose
digest occurs once has no duplicates, so a prefilter on repeated digests keeps it out of the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.columns import sha256, text_or_empty
from deckstrata.operators.sieve import prefilter_by_keys
from deckstrata.operators.skew import lookup_join
from deckstrata.sources.scratch import store

Digest = Callable[[Column], Column]

# A digest is salted if it accounts for at least 1 / MAX_SALTED_DIGESTS of all duplicated rows. At
# most this many digests can qualify, which bounds the size of the broadcast.
MAX_SALTED_DIGESTS = 200_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Only identical texts are duplicates; null is treated as empty. Exactly one row per group is
    kept, even with tied ids or repeated rows: the one with the largest id, with nulls sorting
    lowest. Other columns are ignored. Empty input gives an empty result.
    """
    text = text_or_empty(text_column)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        text.alias("text"),
        digest(text).alias("digest"),
    )
    text_sha256 = sha256(F.col("text")).alias("name")
    hashed_rows = store(
        texts.select(
            "doc_id",
            "digest",
            text_sha256,
            F.monotonically_increasing_id().alias("row"),
        )
    ).rows
    duplicate_keys = store(
        hashed_rows.groupBy("digest", "name")
        .agg(
            F.count("*").alias("rows"),
            F.expr("max_by(row, (doc_id, row)) AS tie_winner"),
        )
        .filter("rows > 1")
    )

    candidates = prefilter_by_keys(
        texts, duplicate_keys.rows, "digest", duplicate_keys.row_count
    ).possible
    agg_exprs = [F.max("doc_id").alias("doc_id"), F.sum("copies").alias("copies")]
    salted_groups = _salt_winners(
        candidates.withColumn("copies", F.lit(1)), duplicate_keys.rows, agg_exprs
    )
    groups = _overall_winners(
        salted_groups.filter("salt IS NOT NULL OR copies > 1"), agg_exprs
    )
    group_lookup = groups.select(
        text_sha256, F.col("doc_id").alias("winner"), "copies"
    ).join(duplicate_keys.rows.select("name", "tie_winner").hint("merge"), "name")
    return lookup_join(
        hashed_rows, group_lookup, "name", duplicate_keys.row_count, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(winner, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "copies IS NULL OR (doc_id <=> winner AND row = tie_winner) AS kept",
        "lower(hex(name)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Digest = F.xxhash64,
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each text, with columns unchanged.

    Ties on text and id are broken by the values of the other columns.
    """
    text = text_or_empty(text_column)
    is_text = {name: name.lower() == text_column.lower() for name in docs.columns}
    # The text is already shuffled as the key, so the payload only records whether it was null.
    payload = F.struct(
        *(
            column(n).isNotNull().alias(n) if is_text[n] else column(n)
            for n in docs.columns
        )
    )
    texts = docs.select(
        text.alias("text"),
        digest(text).alias("digest"),
        F.struct(column(id_column).alias("id"), F.xxhash64(F.to_json(payload))).alias(
            "rank"
        ),
        payload.alias("rest"),
    )
    duplicate_keys = store(
        texts.groupBy("digest").agg(F.count("*").alias("rows")).filter("rows > 1")
    )

    candidates, unique_rows = prefilter_by_keys(
        texts, duplicate_keys.rows, "digest", duplicate_keys.row_count
    )
    agg_exprs = [F.max("rank").alias("rank"), F.max_by("rest", "rank").alias("rest")]
    salted_groups = _salt_winners(candidates, duplicate_keys.rows, agg_exprs)
    deduped = _overall_winners(salted_groups, agg_exprs).unionByName(unique_rows)
    output_columns = [
        (
            F.when(deduped["rest"][name], deduped["text"])
            if is_text[name]
            else deduped["rest"][name]
        )
        for name in docs.columns
    ]
    return deduped.select(output_columns).toDF(*docs.columns)


def _salt_winners(
    texts: DataFrame, duplicate_keys: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate to one row per text and ``salt``, which is null for unsalted digests.

    All duplicates within a partition get the same salt, so Spark's partial aggregation acts as the
    local stage: only one row per text and partition is shuffled.
    """
    total_duplicate_rows = duplicate_keys.select(F.sum("rows")).scalar()
    salt_counts = (
        duplicate_keys.filter(
            F.col("rows") >= total_duplicate_rows / MAX_SALTED_DIGESTS
        )
        .groupBy("digest")
        .agg(F.ceil(F.sqrt(F.sum("rows"))).alias("salts"))
    )
    return (
        texts.join(F.broadcast(salt_counts), "digest", "left")
        .withColumn("salt", F.spark_partition_id() % F.col("salts"))
        .groupBy("digest", "salt", "text")
        .agg(*agg_exprs)
    )


def _overall_winners(
    salted_groups: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge the per-salt aggregates into one row per text."""
    stored_groups = store(salted_groups).rows
    merged = (
        stored_groups.filter("salt IS NOT NULL")
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )
    return merged.unionByName(stored_groups.filter("salt IS NULL").drop("salt"))
