"""K-means clustering of units into archetypes by their stats.

Stats are small integers, so many cards have identical values. A single scan counts each distinct
combination of stats, and k-means iterates over those weighted points instead of the full catalogue.
"""

from math import ceil, sqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.schema import CARD_KEY, CARD_STATS
from deckstrata.sources.scratch import store

SEED = 1
POINTS_PER_TASK = 100_000

# Training stops only when no centroid moves more than this many standard deviations. Each iteration
# lowers the sum of squares, which guarantees convergence, so maxIter is effectively disabled.
CONVERGENCE_TOLERANCE = 0.02
NO_LIMIT = 2**31 - 1


def cluster_units(cards: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return the ``archetype`` and its cluster size for each card with all four stats."""
    units = cards.dropna(subset=CARD_STATS)
    points = store(units.groupBy(*CARD_STATS).agg(F.count("*").alias("cards")))
    if points.row_count < 2:
        return units.selectExpr(
            CARD_KEY, "0 AS archetype", f"{units.count()}L AS archetype_size"
        )

    features = _standardise_stats(points.rows)
    # Centroid initialisation depends on partitioning and row order, so make both deterministic.
    train_df = (
        points.rows.repartition(
            max(2, ceil(points.row_count / POINTS_PER_TASK)), *CARD_STATS
        )
        .sortWithinPartitions(*CARD_STATS)
        .withColumn("features", features)
    )
    model = KMeans(
        k=num_clusters,
        seed=SEED,
        maxIter=NO_LIMIT,
        tol=CONVERGENCE_TOLERANCE,
        weightCol="cards",
        predictionCol="archetype",
    ).fit(train_df)

    clustered_df = model.transform(points.rows.withColumn("features", features))
    cluster_sizes = dict(
        clustered_df.groupBy("archetype").agg(F.sum("cards")).collect()
    )
    size_array = F.lit(
        [cluster_sizes.get(cluster_id, 0) for cluster_id in range(num_clusters)]
    )
    return model.transform(units.withColumn("features", features)).select(
        CARD_KEY,
        "archetype",
        F.get(size_array, "archetype").cast("bigint").alias("archetype_size"),
    )


def _standardise_stats(points_df: DataFrame) -> Column:
    """Scale stats to mean 0 and variance 1, weighted by card count. Constant stats become 0."""
    sums = points_df.selectExpr(
        "sum(cards) AS cards",
        *(f"sum(decimal({stat}) * cards) AS {stat}" for stat in CARD_STATS),
        *(
            f"sum(decimal({stat}) * {stat} * cards) AS {stat}_squared"
            for stat in CARD_STATS
        ),
    ).first()
    scaled = []
    for stat in CARD_STATS:
        total = int(sums[stat])
        sum_of_squares = int(sums[f"{stat}_squared"])
        stddev = sqrt(sums.cards * sum_of_squares - total**2) / sums.cards
        scaled.append(
            (F.col(stat) - total / sums.cards) / stddev if stddev else F.lit(0.0)
        )
    return array_to_vector(F.array(*scaled))
