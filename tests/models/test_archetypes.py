from collections import Counter

import numpy as np

from deckstrata.models.archetypes import cluster_units
from deckstrata.queries.models import card_archetypes
from deckstrata.schema import CARD_STATS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.tables import make_raw_df, get_sample_folder, read_sample_records


def check_clusters_and_get_unexplained_variance(clustered_df, cards):
    """Validate cluster assignments and return the ratio of within-cluster to total variance."""
    stats = {card["card_id"]: tuple(map(card.get, CARD_STATS)) for card in cards}
    rows = clustered_df.collect()
    assert sorted(row.card_id for row in rows) == sorted(
        k for k in stats if None not in stats[k]
    )

    sizes = Counter(row.archetype for row in rows)
    assert set(sizes) <= set(range(8))
    assert all(row.archetype_size == sizes[row.archetype] for row in rows)
    assignments = {(stats[row.card_id], row.archetype) for row in rows}
    assert len(assignments) == len(dict(assignments))

    points = np.array([stats[row.card_id] for row in rows], dtype=float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.unique([row.archetype for row in rows], return_inverse=True)[1]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(sizes))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    return assigned_sq_distances.sum() / (points**2).sum()


def test_eight_archetypes_explain_most_sample_variance(spark):
    clustered_df = card_archetypes(spark, get_sample_folder("sf0.01"))
    assert (
        check_clusters_and_get_unexplained_variance(
            clustered_df, read_sample_records("cards", "sf0.01")
        )
        < 0.3
    )


def test_extreme_stats_produce_valid_clusters():
    cards = generate_edge_case_tables()["cards"]
    assert (
        check_clusters_and_get_unexplained_variance(
            cluster_units(make_raw_df("cards", *cards)), cards
        )
        < 0.3
    )


def test_clusters_are_independent_of_row_order_and_partitioning():
    cards = read_sample_records("cards")
    reordered_df = make_raw_df("cards", *reversed(cards)).repartition(7)
    assert_same_rows(
        cluster_units(reordered_df), cluster_units(make_raw_df("cards", *cards))
    )


def test_identical_units_share_one_archetype():
    cards_df = make_raw_df(
        "cards",
        *({"card_id": card_id} | dict.fromkeys(CARD_STATS, 3) for card_id in (1, 2))
    )
    assert_same_rows(cluster_units(cards_df), [(1, 0, 2), (2, 0, 2)])


def test_returns_no_archetypes_without_units():
    clustered_df = cluster_units(make_raw_df("cards", {"card_id": 1}))
    assert [dtype for _, dtype in clustered_df.dtypes] == ["bigint", "int", "bigint"]
    assert clustered_df.collect() == []
