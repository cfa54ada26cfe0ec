"""Linear regression that estimates a unit's fair cost from its stats.

The model is least squares with shared slopes and one intercept per card type. Centring within each
type eliminates the intercepts, so one aggregation yields a 3 x 3 system for any number of types.
Outliers and collinear stats would make this numerically unstable in floating point, so the sums are
exact integers, the system is solved with fractions, and predictions use decimals.
"""

from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.rows import row_digest
from deckstrata.operators.skew import lookup_join
from deckstrata.schema import CARD_KEY, CARD_STATS
from deckstrata.sources.scratch import store

COST = "cost_to_play"
PREDICTORS = ("cost_to_operate", "attack", "hit_point")
TERMS = tuple(product(PREDICTORS, (*PREDICTORS, COST)))

# Enough precision to keep costs accurate to five decimal places for any 32-bit stat value.
SLOPE_PLACES = 16


def fair_costs(cards: DataFrame) -> DataFrame:
    """Return ``cost_to_play`` and the predicted ``fair_cost`` for each card with all four stats."""
    # Hashing gives a fixed-width, null-safe join key, so a null type forms its own group.
    units = cards.dropna(subset=CARD_STATS).select(
        CARD_KEY, *CARD_STATS, row_digest(["card_type"]).alias("type_key")
    )
    type_sums = store(
        units.groupBy("type_key").agg(
            F.count("*").alias("cards"),
            *(F.expr(f"sum(decimal({stat})) AS {stat}") for stat in CARD_STATS),
            *(F.expr(f"sum(decimal({a}) * {b}) AS {a}_{b}") for a, b in TERMS),
        )
    )
    slopes = _solve(_build_normal_equations(type_sums.rows))
    weighted_sum = sum(
        _as_decimal(slope) * F.col(stat) for slope, stat in zip(slopes, PREDICTORS)
    )
    intercept = ((F.col(COST) - weighted_sum) / F.col("cards")).alias("intercept")
    intercepts_df = type_sums.rows.select("type_key", intercept)
    return lookup_join(units, intercepts_df, "type_key", type_sums.row_count).select(
        CARD_KEY,
        COST,
        (F.col("intercept") + weighted_sum).cast("double").alias("fair_cost"),
    )


def _build_normal_equations(type_sums_df: DataFrame) -> list[list[Fraction]]:
    """Build the augmented matrix ``[X'X | X'y]`` for stats centred within each card type."""
    # Types of equal size share a denominator, and n cards give fewer than sqrt(2 n) distinct sizes.
    sums_by_size = (
        type_sums_df.groupBy("cards")
        .agg(
            *(F.expr(f"sum(cards * {a}_{b} - {a} * {b}) AS {a}_{b}") for a, b in TERMS)
        )
        .collect()
    )

    def sum_centred_products(a: str, b: str) -> Fraction:
        return sum(Fraction(row[f"{a}_{b}"]) / row.cards for row in sums_by_size)

    return [
        [sum_centred_products(a, b) for b in (*PREDICTORS, COST)] for a in PREDICTORS
    ]


def _solve(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solve by Gauss-Jordan elimination. Linearly dependent predictors get a slope of 0."""
    for index in range(len(matrix)):
        if pivot := matrix[index][index]:
            pivot_row = [value / pivot for value in matrix[index]]
            matrix = [
                [a - row[index] * b for a, b in zip(row, pivot_row)] for row in matrix
            ]
            matrix[index] = pivot_row
    return [row[-1] for row in matrix]


def _as_decimal(slope: Fraction) -> Column:
    return F.lit(Decimal(f"{int(slope * 10**SLOPE_PLACES)}e-{SLOPE_PLACES}"))
