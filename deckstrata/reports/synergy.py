"""Play style reports: rule-based card tags and the combos formed by pairs of tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.tagging import with_tags
from deckstrata.schema import CARD_KEY

SEARCHED_FIELDS = ("keywords", "card_effect", "card_type", "card_sub_type")


def card_tags(cards: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Return one row per card and tag, with the matching rule count and the first rule's ID."""
    tagged = with_tags(cards, [CARD_KEY], tag_rules, SEARCHED_FIELDS)
    # With plain inline, Spark adds a filter on the array size and evaluates every rule twice.
    return tagged.select(CARD_KEY, F.inline_outer("tags")).filter(
        F.col("tag_name").isNotNull()
    )


def rule_usage(cards: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Count the cards matched by each tag rule, with a reason for rules that match none."""
    rules_tagged_by_id = tag_rules.dropna(subset="tag_name").withColumn(
        "tag_name", F.col("rule_id").cast("string")
    )
    match_counts = (
        card_tags(cards, rules_tagged_by_id)
        .groupBy(F.col("first_rule_id").alias("rule_id"))
        .agg(F.count("*").alias("card_count"))
    )
    idle_reason = (
        F.when(F.col("tag_name").isNull(), "no_tag")
        .when(
            ~F.coalesce("match_field", F.lit("")).isin(*SEARCHED_FIELDS),
            "unknown_field",
        )
        .when(F.coalesce("match_text", F.lit("")) == "", "no_text")
        .when(F.col("card_count").isNull(), "no_match")
    )
    return tag_rules.join(match_counts, "rule_id", "left").select(
        "rule_id",
        "tag_name",
        F.coalesce("card_count", F.lit(0)).alias("card_count"),
        idle_reason.alias("idle_reason"),
    )


def combo_pair_counts(
    cards: DataFrame, tag_rules: DataFrame, combo_rules: DataFrame
) -> DataFrame:
    """Count unordered pairs of distinct cards matching a combo's two tags, per combo and nation.

    Pairs are counted without being materialized. Given A cards with the first tag, B with the
    second and C with both, there are A * B ordered pairs, minus C self-pairs, minus C (C - 1) / 2
    reversed duplicates.
    """
    cards_with_nation = cards.filter(F.col("card_nation").isNotNull())
    tag_sets = (
        with_tags(
            cards_with_nation, [CARD_KEY, "card_nation"], tag_rules, SEARCHED_FIELDS
        )
        .groupBy("card_nation", F.col("tags.tag_name").alias("tags"))
        .agg(F.count("*").alias("cards"))
    )
    combo_tags = combo_rules.filter(
        "first_tag IS NOT NULL AND second_tag IS NOT NULL"
    ).selectExpr(
        "combo_id",
        "second_tag",
        "posexplode(array(first_tag, second_tag)) AS (side, tag)",
    )
    counts = (
        tag_sets.withColumn("tag", F.explode_outer("tags"))
        .join(combo_tags, "tag")
        .groupBy("combo_id", "card_nation")
        .agg(
            F.expr("sum(IF(side = 0, cards, 0)) AS first_cards"),
            F.expr("sum(IF(side = 1, cards, 0)) AS second_cards"),
            F.expr(
                "sum(IF(side = 0 AND array_contains(tags, second_tag), cards, 0)) AS both"
            ),
        )
    )
    # Use decimals: the products can overflow 64 bits even when their difference fits.
    first, second, both = (
        F.col(name).cast("decimal(15, 0)")
        for name in ("first_cards", "second_cards", "both")
    )
    pair_count = (first * second - both * (both + 1) / 2).cast("bigint")
    return (
        counts.withColumn("pair_count", pair_count)
        .filter(F.col("pair_count") > 0)
        .drop("both")
    )
