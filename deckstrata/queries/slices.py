"""Typical ad hoc report slices, one for each filter propagation pattern."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.operators.projection import union_with_label
from deckstrata.plans.gold import gold_table
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import silver_reader
from deckstrata.reports.slicing import Measure, Slice, answer
from deckstrata.schema import SOURCE_TABLES
from deckstrata.session import map_concurrently

SAVED_SLICES = {
    "children_of_active_cards": Slice(
        "spawnables",
        {"children": Measure(), "avg_attack": Measure("avg", "spawn_attack")},
        by=["card_nation", "spawn_card_type"],
        filters={"cards": "status = 'Active'"},
    ),
    "cards_with_strong_children": Slice(
        "cards",
        {"cards": Measure(), "avg_cost": Measure("avg", "cost_to_play")},
        by=["expansion", "card_rarity"],
        filters={"spawnables": "spawn_attack >= 5"},
    ),
    "lent_permanent_spawners": Slice(
        "exile",
        {"loans": Measure(), "cards": Measure("distinct", "card_id")},
        by=["also_used_by"],
        filters={
            "cards": "is_permanent_pool",
            "spawnables": "child_card_id IS NOT NULL",
        },
    ),
    "loans_by_card_type": Slice("exile", {"loans": Measure()}, by=["card_type"]),
    "weather_costs": Slice(
        "forecast",
        {"avg_cost": Measure("avg", "forecast_card_cost")},
        by=["parent_card_name"],
    ),
    "rules_per_tag": Slice("synergy_tag_rules", {"rules": Measure()}, by=["tag_name"]),
    "best_combo_per_tag": Slice(
        "synergy_combo_rules",
        {"best_score": Measure("max", "synergy_score")},
        by=["first_tag"],
    ),
}


def gold_adhoc_slicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved slices and return one row per slice, group and measure."""
    read_silver = silver_reader(spark, data_dir)
    gold = map_concurrently(
        spark, lambda table: gold_table(read_silver, table), SOURCE_TABLES
    )

    def evaluate_and_unpivot(name: str) -> DataFrame:
        spec = SAVED_SLICES[name]
        first_group, second_group, *_ = (*spec.by, "NULL", "NULL")
        return (
            answer(gold.__getitem__, spec)
            .selectExpr(
                f"string({first_group}) AS first_group",
                f"string({second_group}) AS second_group",
                *(f"double({measure}) AS {measure}" for measure in spec.measures),
            )
            .unpivot(
                ["first_group", "second_group"], None, "measure_name", "measure_value"
            )
        )

    return union_with_label(
        map_concurrently(spark, evaluate_and_unpivot, SAVED_SLICES), "slice_name"
    )


GOLD_ADHOC_SLICING_SQL = sql.union_all(
    f"""SELECT '{name}' AS slice_name, first_group::VARCHAR AS first_group,
               second_group::VARCHAR AS second_group, measure_name,
               measure_value::DOUBLE AS measure_value
        FROM ({statement} GROUP BY 1, 2) AS grouped(first_group, second_group)
        UNPIVOT INCLUDE NULLS (measure_value FOR measure_name
                               IN (COLUMNS(* EXCLUDE (first_group, second_group))))"""
    for name, statement in {
        "children_of_active_cards": """
            SELECT card_nation, spawn_card_type, count(*) AS children,
                   avg(spawn_attack) AS avg_attack
            FROM spawnables JOIN cards USING (card_id) WHERE status = 'Active'""",
        "cards_with_strong_children": """
            SELECT expansion, card_rarity, count(*) AS cards, avg(cost_to_play) AS avg_cost
            FROM cards
            WHERE card_id IN (SELECT card_id FROM spawnables WHERE spawn_attack >= 5)""",
        "lent_permanent_spawners": """
            SELECT also_used_by, NULL, count(*) AS loans, count(DISTINCT card_id) AS cards
            FROM exile
            WHERE card_id IN (SELECT card_id FROM cards WHERE is_permanent_pool)
              AND card_id IN (SELECT card_id FROM spawnables WHERE child_card_id IS NOT NULL)""",
        "loans_by_card_type": """
            SELECT card_type, NULL, count(*) AS loans FROM exile LEFT JOIN cards USING (card_id)""",
        "weather_costs": """
            SELECT parent_card_name, NULL, avg(forecast_card_cost) AS avg_cost FROM forecast""",
        "rules_per_tag": "SELECT tag_name, NULL, count(*) AS rules FROM synergy_tag_rules",
        "best_combo_per_tag": """
            SELECT first_tag, NULL, max(synergy_score) AS best_score FROM synergy_combo_rules""",
    }.items()
)
