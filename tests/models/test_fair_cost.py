from fractions import Fraction

import numpy as np
import pytest

from deckstrata.models.fair_cost import fair_costs
from deckstrata.queries.models import card_cost_model
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import make_raw_df, get_sample_folder, read_sample_records

PREDICTORS = ("cost_to_operate", "attack", "hit_point")


def project_onto_span(target, columns):
    """Project the target orthogonally onto the column space using exact rational arithmetic."""
    basis = []
    for column in columns:
        vector = np.array([Fraction(entry) for entry in column])
        residual = vector - sum(
            axis * (axis @ vector) / (axis @ axis) for axis in basis
        )
        if any(residual):
            basis.append(residual)
    return sum(
        axis * (axis @ np.array(target, dtype=object)) / (axis @ axis) for axis in basis
    )


def assert_least_squares(costs_df, cards):
    """Assert that the costs match a least-squares fit with one indicator column per card type."""
    units = [c for c in cards if None not in map(c.get, (*PREDICTORS, "cost_to_play"))]
    types = [unit.get("card_type") for unit in units]
    indicators = [
        [card_type == category for card_type in types] for category in set(types)
    ]
    stats = [[unit[stat] for unit in units] for stat in PREDICTORS]
    fitted = map(
        float,
        project_onto_span([unit["cost_to_play"] for unit in units], indicators + stats),
    )
    expected = {
        (unit["card_id"], unit["cost_to_play"]): cost
        for unit, cost in zip(units, fitted)
    }
    actual = {
        (row.card_id, row.cost_to_play): row.fair_cost for row in costs_df.collect()
    }
    assert actual == pytest.approx(expected, rel=1e-5, abs=1e-4)


def test_sample_costs_match_least_squares_fit(spark):
    assert_least_squares(
        card_cost_model(spark, get_sample_folder()), read_sample_records("cards")
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("seed", [2, 12, 14])
def test_handles_extreme_stats_and_null_types(seed):
    cards = generate_edge_case_tables(seed)["cards"]
    assert_least_squares(fair_costs(make_raw_df("cards", *cards)), cards)


@pytest.mark.parametrize(
    "stats_of",
    [
        pytest.param(
            lambda n: (n % 5, 3 * (n % 5), n % 7), id="one stat follows another"
        ),
        pytest.param(
            lambda n: (n % 5, n % 7, n % 5 + n % 7), id="one is the sum of two"
        ),
        pytest.param(lambda n: (n % 3, 4, n % 7), id="constant within each type"),
        pytest.param(lambda n: (0, 0, 0), id="all constant"),
    ],
)
def test_costs_are_well_defined_with_collinear_predictors(stats_of):
    cards = [
        {"card_id": n, "card_type": ["a", "A", None][n % 3], "cost_to_play": n * n % 11}
        | dict(zip(PREDICTORS, stats_of(n)))
        for n in range(40)
    ]
    assert_least_squares(fair_costs(make_raw_df("cards", *cards)), cards)


def test_returns_no_costs_without_units():
    assert (
        fair_costs(make_raw_df("cards", {"card_id": 1, "cost_to_play": 1})).collect()
        == []
    )
