"""Build validity periods from a change log (slowly changing dimension, SCD Type 2).

A window partitioned by key would sort all changes for a hot key in one task. Hot keys are
therefore split into time segments with roughly equal row counts. Periods are built within each
segment, then merged across segment boundaries using one summary row per segment.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.functions.names import quote, quote_all
from deckstrata.operators.merge import latest_per_key
from deckstrata.operators.skew import find_large_groups
from deckstrata.session import get_shuffle_partitions
from deckstrata.sources.scratch import store

MAX_SEGMENTS = 4096


def build_version_history(
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time: str,
    sequence: str,
    deleted: str,
) -> DataFrame:
    """Return one row per period in which a key existed with unchanged ``value_cols``.

    ``key``, ``time`` (a timestamp without time zone) and ``deleted`` must be non-null. Changes with
    the same key and time are deduplicated to the latest by ``sequence``. The result has the key,
    the value columns, ``version_number``, ``valid_from``, ``valid_to`` (null for an open period)
    and ``is_current``.
    """
    states = changes.selectExpr(
        f"{quote(key)} AS key",
        f"{quote(time)} AS valid_from",
        f"{quote(sequence)} AS sequence",
        f"IF({quote(deleted)}, NULL, struct({quote_all(value_cols)})) AS state",
    )
    hot_keys = find_large_groups(states, "key")
    if hot_keys.row_count:
        hot_states = states.join(F.broadcast(hot_keys.rows), "key", "left_semi")
        other_states = states.join(F.broadcast(hot_keys.rows), "key", "left_anti")
        periods = _periods_by_key(other_states).unionByName(
            _periods_by_segment(hot_states)
        )
    else:
        periods = _periods_by_key(states)

    return periods.filter(F.col("state").isNotNull()).select(
        F.col("key").alias(key),
        "state.*",
        F.col("version_number").cast("int"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _periods_by_key(states: DataFrame) -> DataFrame:
    """Build periods for non-skewed keys. All windows share one shuffle and one sort."""
    window = Window.partitionBy("key").orderBy("valid_from", "sequence")
    is_superseded = F.lead("valid_from").over(window).eqNullSafe(F.col("valid_from"))
    deduplicated = states.withColumn("is_outdone", is_superseded).filter(
        ~F.col("is_outdone")
    )
    return _collapse_states(deduplicated, ["key"]).drop("is_first")


def _periods_by_segment(states: DataFrame) -> DataFrame:
    """Build periods for hot keys, deduplicating by aggregation as a timestamp can be hot too."""
    deduplicated = latest_per_key(states, ["key", "valid_from"], ["sequence"])
    segments = _segment_by_time(deduplicated, measured=states)
    return _merge_across_segments(
        store(_collapse_states(segments, ["key", "segment"])).rows
    )


def _collapse_states(states: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Collapse consecutive equal states. A null state is a deletion and adds no version."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    flagged = states.withColumns(
        {
            "is_first": F.lag("valid_from").over(window).isNull(),
            "is_repeat": F.col("state").eqNullSafe(F.lag("state").over(window)),
        }
    )
    return flagged.filter(F.col("is_first") | ~F.col("is_repeat")).select(
        *partition_cols,
        "state",
        "is_first",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        F.count("state").over(window).alias("version_number"),
    )


def _segment_by_time(states: DataFrame, measured: DataFrame) -> DataFrame:
    """Assign each row a ``segment`` by bucketing on the timestamp quantiles of ``measured``."""
    num_segments = min(16 * get_shuffle_partitions(states.sparkSession), MAX_SEGMENTS)
    boundaries = measured.select(_epoch_seconds()).approxQuantile(
        "moment",
        [index / num_segments for index in range(1, num_segments)],
        0.25 / num_segments,
    )
    bucketizer = Bucketizer(
        splits=[float("-inf"), *sorted(set(boundaries)), float("inf")],
        inputCol="moment",
        outputCol="segment",
    )
    bucketed = bucketizer.transform(states.select("*", _epoch_seconds()))
    return bucketed.select(*states.columns, F.col("segment").cast("int"))


def _epoch_seconds() -> Column:
    # Avoid timestampdiff: it uses the session time zone, which reorders timestamps in a DST gap.
    since_epoch = F.col("valid_from") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(20, 6)").cast("double").alias("moment")


def _merge_across_segments(periods: DataFrame) -> DataFrame:
    """Merge periods that span segment boundaries, adjusting version numbers and ``valid_to``."""
    is_first = F.col("is_first")
    is_last = F.col("valid_to").isNull()
    boundary_periods = periods.filter(is_first | is_last)
    segments = boundary_periods.groupBy("key", "segment").agg(
        F.max_by("state", is_first).alias("first_state"),
        F.max_by("state", is_last).alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
        F.max("version_number").alias("versions"),
    )

    # Each window partition has one row per segment, so at most MAX_SEGMENTS rows.
    window = Window.partitionBy("key").orderBy("segment")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("key").orderBy(F.desc("segment"))
    following = following.rowsBetween(Window.unboundedPreceding, -1)

    is_continuation = F.col("first_state").eqNullSafe(F.lag("last_state").over(window))
    already_counted = (F.col("continues") & F.col("first_state").isNotNull()).cast(
        "long"
    )
    prior_versions = F.sum(F.col("versions") - already_counted).over(preceding)
    first_change = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    adjustments = segments.withColumn("continues", is_continuation).select(
        "key",
        "segment",
        "continues",
        (F.coalesce(prior_versions, F.lit(0)) - already_counted).alias(
            "version_offset"
        ),
        F.min(first_change).over(following).alias("next_start"),
    )
    return (
        periods.join(adjustments, ["key", "segment"])
        .filter(~(is_first & F.col("continues")))
        .select(
            "key",
            "state",
            "valid_from",
            F.coalesce("valid_to", "next_start").alias("valid_to"),
            (F.col("version_number") + F.col("version_offset")).alias("version_number"),
        )
    )
