import pytest
from pyspark.sql import functions as F

from deckstrata.models import type_fill
from deckstrata.models.type_fill import predict_types
from deckstrata.queries.inputs import read_table
from deckstrata.queries.models import card_type_fill
from deckstrata.schema import CARD_STATS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_df, get_sample_folder


@pytest.fixture(scope="module")
def cards(spark):
    return read_table(spark, get_sample_folder(), "cards")


def get_predictions(cards_df):
    return predict_types(cards_df).select("card_id", "predicted_type")


def test_predicts_most_held_out_types_correctly(spark):
    predictions_df = card_type_fill(spark, get_sample_folder("sf0.01"))
    held_out = predictions_df.filter("split_name = 'holdout'").collect()
    assert (
        sum(row.predicted_type == row.card_type for row in held_out)
        > 0.75 * len(held_out)
        > 300
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(cards):
    masked_type = F.when(F.col("card_id") % 5 == 0, "made up").otherwise(
        F.col("card_type")
    )
    masked_df = cards.withColumn("card_type", masked_type).repartition(5, "card_name")
    assert_same_rows(get_predictions(masked_df), get_predictions(cards))


def test_splitting_types_across_models_preserves_predictions(cards, monkeypatch):
    single_model_predictions = get_predictions(cards).collect()
    monkeypatch.setattr(type_fill, "TYPES_PER_MODEL", 3)
    assert_same_rows(get_predictions(cards), single_model_predictions)


def test_edge_case_predictions_use_training_labels_and_are_consistent():
    cards = {card["card_id"]: card for card in generate_edge_case_tables()["cards"]}
    rows = predict_types(make_raw_df("cards", *cards.values())).collect()
    assert sorted(row.card_id for row in rows) == sorted(cards)

    training_labels = {row.card_type for row in rows if row.split_name == "train"}
    prediction_by_features = {}
    for row in rows:
        expected_split = (
            "unlabelled"
            if row.card_type is None
            else "train" if row.card_id % 5 else "holdout"
        )
        features = tuple(
            map(cards[row.card_id].get, (*CARD_STATS, "keywords", "card_effect"))
        )
        assert row.split_name == expected_split
        assert row.predicted_type in training_labels
        assert row.predicted_type == prediction_by_features.setdefault(
            features, row.predicted_type
        )


@pytest.mark.parametrize(("labelled_id", "predicted"), [(5, None), (6, "Trap")])
def test_handles_zero_or_one_training_card(labelled_id, predicted):
    cards_df = make_raw_df(
        "cards", {"card_id": labelled_id, "card_type": "Trap"}, {"card_id": 1}
    )
    assert_same_rows(
        get_predictions(cards_df), [(labelled_id, predicted), (1, predicted)]
    )
