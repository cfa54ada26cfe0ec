from itertools import combinations, product

from deckstrata.plans.gold import build_gold
from deckstrata.plans.silver import make_silver_reader
from deckstrata.reports.children import busiest_spawners
from deckstrata.reports.nations import largest_nation, veteran_lift
from deckstrata.reports.synergy import combo_pair_counts
from deckstrata.reports.visuals import refresh_visuals, compute_visual_totals
from tests.support.compare import assert_same_rows
from tests.support.source import NEXT_CARDS, make_source_reader
from tests.support.tables import make_raw_df


def make_cards_df(*nations):
    return make_raw_df(
        "cards",
        *(
            {"card_id": card_id, "card_nation": nation}
            for card_id, nation in enumerate(nations)
        )
    )


def test_largest_nation_breaks_ties_by_code_point_and_excludes_null():
    cards_df = make_cards_df("\U0001f0cf", "～", None, None)
    assert_same_rows(largest_nation(cards_df), [("～", 1, 0.25)])


def test_veteran_lift_is_null_without_veterans():
    assert_same_rows(
        veteran_lift(make_cards_df("North")), [("North", 1, 0, 1.0, 0.0, None)]
    )


def test_spawners_are_ranked_by_row_count_then_card_id():
    cards_df = make_raw_df(
        "cards", *({"card_id": card_id, "is_spawnable": True} for card_id in range(5))
    )
    spawnables_df = make_raw_df(
        "spawnables", *({"card_id": card_id} for card_id in (3, 2, 1, 3))
    )
    ranked_df = busiest_spawners(cards_df, spawnables_df, places=2)
    assert_same_rows(ranked_df, [(None, 1, 3, None, 2, 0), (None, 2, 1, None, 1, 0)])


def test_combo_pair_counts_match_brute_force_enumeration():
    tags = ["a", "a", "b", "ab", "ab", "ab", "c", ""]
    combos = list(product("abcd", repeat=2))
    cards = (
        {"card_id": card_id, "card_nation": "", "keywords": keywords}
        for card_id, keywords in enumerate(tags)
    )
    tag_rules = (
        {
            "rule_id": rule_id,
            "tag_name": tag,
            "match_field": "keywords",
            "match_text": tag,
        }
        for rule_id, tag in enumerate("aabc")
    )
    combo_rules = (
        {"combo_id": combo_id, "first_tag": first_tag, "second_tag": second_tag}
        for combo_id, (first_tag, second_tag) in enumerate(combos)
    )
    actual_df = combo_pair_counts(
        make_raw_df("cards", *cards),
        make_raw_df("synergy_tag_rules", *tag_rules),
        make_raw_df("synergy_combo_rules", *combo_rules),
    )
    brute_force_counts = [
        sum(
            (a in x and b in y) or (a in y and b in x) for x, y in combinations(tags, 2)
        )
        for a, b in combos
    ]
    expected_rows = [
        (combo_id, pair_count)
        for combo_id, pair_count in enumerate(brute_force_counts)
        if pair_count
    ]
    assert_same_rows(actual_df.select("combo_id", "pair_count"), expected_rows)


def test_second_refresh_overwrites_all_visuals(lakehouse):
    for read_source in (
        make_source_reader(),
        make_source_reader(cards=make_raw_df("cards", *NEXT_CARDS)),
    ):
        build_gold(
            make_silver_reader(read_source), lakehouse.gold, ["cards", "spawn_chain"]
        )
        refresh_visuals(lakehouse.gold, lakehouse.reports)
    assert_same_rows(
        compute_visual_totals(lakehouse.reports), [("West", 1, 0, None, 1)]
    )
