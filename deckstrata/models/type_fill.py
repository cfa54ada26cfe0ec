"""Card type prediction from stats, keywords and rules text.

The classifier is multinomial naive Bayes over hashed tokens. Training sums integer counts, so it
is independent of row order and partitioning, and prediction needs no shuffle.
"""

from collections.abc import Sequence
from itertools import batched
from math import log

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from deckstrata.operators.skew import repartition_for_parallelism
from deckstrata.schema import CARD_KEY, CARD_STATS
from deckstrata.sources.scratch import store

HOLDOUT_DIVISOR = 5
HASH_WIDTH = 2**13
SMOOTHING = 0.1

# Caps each model at 16 MB, since it is sent to every task. Types are scored independently, so
# additional types go into separate models and the highest score across all models is selected.
TYPES_PER_MODEL = 256

# Differences between a unit's stats predict its type better than the individual stats do.
STAT_GAPS = (
    ("attack", "cost_to_play"),
    ("hit_point", "cost_to_play"),
    ("attack", "hit_point"),
)


def predict_types(cards: DataFrame) -> DataFrame:
    """Return each card with its ``split_name`` and ``predicted_type``.

    Cards without a type are 'unlabelled'. Labelled cards with an id divisible by five form the
    'holdout' split used for evaluation. The model is fitted on the 'train' split only.
    """
    split = (
        F.when(F.col("card_type").isNull(), "unlabelled")
        .when(F.col(CARD_KEY) % HOLDOUT_DIVISOR == 0, "holdout")
        .otherwise("train")
    )
    hasher = HashingTF(
        numFeatures=HASH_WIDTH, binary=True, inputCol="tokens", outputCol="features"
    )
    tokenised_df = repartition_for_parallelism(cards, CARD_KEY).select(
        CARD_KEY, "card_type", split.alias("split_name"), _tokens().alias("tokens")
    )
    features_df = hasher.transform(tokenised_df).drop("tokens")
    train_df = features_df.filter(F.col("split_name") == "train")
    types_df = (
        train_df.groupBy("card_type")
        .agg(F.count("*").alias("cards"))
        .orderBy("card_type")
    )

    scored = features_df.withColumn(
        "best", F.lit(None).cast("struct<score double, name string>")
    )
    for index, batch in enumerate(batched(types_df.toLocalIterator(), TYPES_PER_MODEL)):
        scored = _update_best_prediction(
            store(scored).rows if index else scored, train_df, batch
        )
    return scored.selectExpr(
        CARD_KEY, "card_type", "split_name", "best.name AS predicted_type"
    )


def _update_best_prediction(
    df: DataFrame, train_df: DataFrame, types: Sequence[Row]
) -> DataFrame:
    """Fit a model for ``types`` and update ``best`` where its top prediction scores higher."""
    type_names = [row.card_type for row in types]
    label = F.array_position(F.lit(type_names), F.col("card_type")) - 1
    estimator = NaiveBayes(
        smoothing=SMOOTHING,
        rawPredictionCol="scores",
        probabilityCol="",
        predictionCol="",
    )
    model = estimator.fit(
        train_df.withColumn("label", label).filter(F.col("label") >= 0)
    )

    # Each model normalises its priors over its own cards. Undo that to compare across models.
    smoothed_total = sum(row.cards + SMOOTHING for row in types)
    max_score = F.array_max("scores")
    name = F.element_at(
        F.lit(type_names), F.array_position("scores", max_score).cast("int")
    )
    prediction = F.struct(
        (max_score + log(smoothed_total)).alias("score"), name.alias("name")
    )
    return (
        model.transform(df)
        .withColumn("scores", vector_to_array("scores"))
        .withColumn("best", F.greatest("best", prediction))
        .drop("scores")
    )


def _tokens() -> Column:
    stat_exprs = [
        *CARD_STATS,
        *(f"bigint({left}) - {right}" for left, right in STAT_GAPS),
    ]
    # Null stats also produce a token, since they distinguish tactics and traps from units.
    stats = ", ".join(
        f"concat_ws('=', '{expr}', string({expr}))" for expr in stat_exprs
    )
    keywords = r"transform(split(lower(coalesce(keywords, '')), ','), k -> 'keyword=' || trim(k))"
    words = r"regexp_extract_all(lower(coalesce(card_effect, '')), r'\p{L}+', 0)"
    return F.expr(f"concat(array({stats}), {keywords}, {words})")
