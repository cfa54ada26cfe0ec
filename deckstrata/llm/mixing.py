"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, in a new random order for each epoch. A document's virtual
finish time is the cumulative size of its queue, itself included, divided by the source's target.
The queues are merged by a range sort on that time and truncated at the budget. As a result, the
target proportions hold in every contiguous slice of the mix, to within about one document.

Only ids and sizes are sorted. Texts are shuffled once, and only by ``Mix.documents``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.llm.columns import text_or_empty, word_count
from deckstrata.llm.running import with_running_total
from deckstrata.operators.skew import join_many_to_one, lookup_join
from deckstrata.sources.scratch import store


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``queue`` has one row per document and epoch, whether selected or not."""

    queue: DataFrame
    keyed_documents: DataFrame

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` (the source's target
        size), ``taken`` (the size multiplied by the number of uses) and ``source``.
        """
        output_cols = ["key.doc_id", "size", "source_size", "target"]
        return (
            self.queue.groupBy("row", "key", "size", "source_size", "target")
            .agg(F.count_if("is_taken").alias("uses"))
            .select(*output_cols, F.expr("size * uses AS taken"), "key.source")
        )

    def documents(self) -> DataFrame:
        """Return the selected input rows, once per use, with ``epoch`` and ``position`` added.

        ``position`` is the total size of all preceding documents and defines the training order.
        Both columns replace input columns of the same name. Rows with the same id, source and text
        all take their remaining columns from an arbitrary one of them.
        """
        selected = self.queue.filter("is_taken").select("key", "epoch", "position")
        unique_docs = self.keyed_documents.dropDuplicates(["key"]).hint("merge")
        fields = self.keyed_documents.schema["document"].dataType.names
        doc_cols = [
            name for name in fields if name.lower() not in ("epoch", "position")
        ]
        return join_many_to_one(store(selected).rows, unique_docs, "key").select(
            *(F.col("document")[name].alias(name) for name in doc_cols),
            "epoch",
            "position"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size_fn: Callable[[Column], Column] = word_count,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Allocate a budget of ``budget_share`` times the corpus size across sources by weight.

    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed to the other sources by weight. Documents
    are never split: the mix stops before the first one that would exceed the budget. The result is
    deterministic for the same rows and ``seed``.

    Null is treated as a regular source. Sources without a positive weight contribute nothing.
    Null and empty texts have size 0 and are never selected. Duplicate rows and rows with a null id
    count as separate documents. Ties in finish time are broken by source. Other columns are
    ignored. Empty input gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and at least one epoch is needed"
        )
    key = F.struct(
        column(id_column).alias("doc_id"),
        column(source_column).alias("source"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    )
    doc_sizes = store(
        docs.select(
            key.alias("key"),
            size_fn(text_or_empty(text_column)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    ).rows.withColumn("flow", _source_join_key(F.col("key.source")))

    source_weights = weights.groupBy(
        _source_join_key(F.col("source")).alias("flow")
    ).agg(F.sum("weight").alias("sum"))
    sources = store(
        doc_sizes.groupBy("flow")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "flow", "left")
        .selectExpr("flow", "source_size", "greatest(double(sum), 0D) AS weight")
    )
    budget = budget_share * (sources.rows.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * float(max_epochs)
    target = F.least(
        capacity, F.col("weight") * _size_per_weight(sources.rows, capacity, budget)
    )
    targets = sources.rows.select("flow", "source_size", target.alias("target"))

    doc_epochs = doc_sizes.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    ).withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    sort_cols = ["epoch", "draw", "row"]
    queued = with_running_total(
        doc_epochs, "served", F.col("size"), sort_cols, group=["flow"]
    )
    schedule = lookup_join(
        queued, targets, "flow", sources.row_count, measured=doc_sizes
    ).withColumn(
        "finish_time", F.coalesce(F.try_divide("served", "target"), F.lit(float("inf")))
    )
    merged = with_running_total(
        schedule, "end", F.col("size"), ["finish_time", "flow", *sort_cols]
    )
    is_taken = (F.col("end") <= budget) & (F.col("target") > 0) & (F.col("size") > 0)
    # Match the stored key's type, or the join would add a cast and shuffle the texts again.
    stored_key = key.cast(doc_sizes.schema["key"].dataType)
    return Mix(
        merged.withColumns(
            {"position": F.col("end") - F.col("size"), "is_taken": is_taken}
        ),
        docs.select(stored_key.alias("key"), F.struct("*").alias("document")),
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are sorted by code point, with nulls last.
    """
    sources = docs.select(column(source_column).alias("source")).distinct()
    ranked = with_running_total(
        sources.withColumn("is_null", F.isnull("source")),
        "rank",
        F.lit(1),
        ["is_null", "source"],
    )
    index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select("source", F.get(F.lit(list(pattern)), index).alias("weight"))


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source"))


def _size_per_weight(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Return the size per unit of weight after redistributing the excess of capped sources."""
    allocation = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * allocation
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        updated = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else allocation
        )
        if updated <= allocation:
            return allocation
        allocation = updated
