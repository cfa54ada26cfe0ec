"""Bounded, stratified sampling of labelled texts for model training."""

from collections import Counter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.columns import text_or_empty
from deckstrata.sources.scratch import store


class SampleLimits(NamedTuple):
    """Maximum total rows and characters in a sample, split evenly across labels."""

    rows: int
    chars: int


class Example(NamedTuple):
    """A sampled text. ``weight`` is the number of labelled texts it represents."""

    text: str
    label: Any
    group: str | None
    weight: float


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
    group_column: str | None = None,
) -> list[Example]:
    """Sample full texts for each label by id hash, in a deterministic pseudo-random order.

    Ids are sampled first, so only the selected texts leave the scan stage. Excludes null ids and
    labels, ids with conflicting labels, null or empty texts, and texts longer than a quarter of
    the per-label character budget. Texts that share an id are deduplicated by keeping the first
    in lexicographic order.
    """
    labels_df = (
        labels.select(column(id_column), column(label_column))
        .toDF("id", "label")
        .dropna()
    )
    label_counts = store(labels_df.groupBy("label").agg(F.count("*").alias("labelled")))
    if not label_counts.row_count:
        return []
    if label_counts.row_count > limits.rows:
        raise ValueError(
            f"{label_counts.row_count} labels do not fit a sample of {limits.rows} rows"
        )
    rows_per_label, chars_per_label = (
        limit // label_counts.row_count for limit in limits
    )

    # Pre-filter by hash so only about twice the target sample is shuffled, at any input size.
    label_window = Window.partitionBy("label").orderBy("draw", "id")
    candidates_df = store(
        labels_df.join(F.broadcast(label_counts.rows), "label")
        .withColumn("draw", F.xxhash64("id") / 2.0**64 + 0.5)
        .filter(F.col("draw") <= (2 * rows_per_label + 20) / F.col("labelled"))
        .distinct()
        .withColumn("place", F.row_number().over(label_window))
        .filter(F.col("place") <= rows_per_label)
    ).rows
    conflicting_ids_df = (
        labels_df.join(
            F.broadcast(candidates_df.selectExpr("id", "label AS drawn_label")), "id"
        )
        .filter("label != drawn_label")
        .select("id")
        .distinct()
    )
    sampled_ids_df = candidates_df.join(
        F.broadcast(conflicting_ids_df), "id", "left_anti"
    )
    group = F.lit(None) if group_column is None else column(group_column)
    text = text_or_empty(text_column)
    content = F.struct(text.alias("text"), group.cast("string").alias("group"))
    sample = (
        docs.select(column(id_column).alias("id"), content.alias("content"))
        .join(F.broadcast(sampled_ids_df), "id")
        .filter(F.length("content.text").between(1, chars_per_label // 4))
        .groupBy("id", "label", "labelled", "draw")
        .agg(F.min("content").alias("content"))
        .withColumn("chars", F.sum(F.length("content.text")).over(label_window))
        .filter(F.col("chars") <= chars_per_label)
        .collect()
    )
    counts = Counter(row.label for row in sample)
    return [
        Example(
            row.content.text,
            row.label,
            row.content.group,
            row.labelled / counts[row.label],
        )
        for row in sorted(sample, key=lambda row: row.draw)
    ]
