import pandas as pd
import pytest
from pyspark.sql import functions as F

from deckstrata.operators.projection import MissingColumnsError, DuplicateColumnsError
from deckstrata.plans.gold import build_gold, define_flag_filters
from deckstrata.plans.legacy import LEGACY_TABLE, repair_legacy_snapshot
from deckstrata.plans.silver import SilverRule, make_silver_reader, build_silver
from deckstrata.schema import CARD_COLUMNS, FLAG_TABLES
from deckstrata.sources.layer import PublishError
from tests.support.compare import assert_same_rows, values
from tests.support.source import get_current_versions, make_source_reader
from tests.support.tables import make_raw_df, with_failing_task


def test_new_column_is_retained_by_drop_list_and_excluded_by_keep_list():
    def read_with_schema_drift(table):
        df = make_source_reader()(table.lower())
        return df.select(F.lit(1).alias("fresh"), *map(str.upper, reversed(df.columns)))

    assert make_silver_reader(read_with_schema_drift)("CARDS").columns == list(
        CARD_COLUMNS
    )
    exile_columns = make_silver_reader(read_with_schema_drift)("exile").columns
    assert exile_columns == ["fresh", "ALSO_USED_BY", "EXILE_CARD_ID", "CARD_ID"]


def test_missing_required_column_leaves_silver_unchanged(lakehouse):
    build_silver(make_source_reader(), lakehouse.silver)
    versions_before = get_current_versions(lakehouse.silver)
    with pytest.raises(MissingColumnsError, match="is_forecastable"):
        build_silver(
            make_source_reader(cards=make_raw_df("cards_legacy")), lakehouse.silver
        )
    assert get_current_versions(lakehouse.silver) == versions_before


def test_builds_additional_tables_with_custom_rules(spark, lakehouse):
    rules = {"decks": SilverRule(drop=["cover"], casts={"is_legal": "boolean"})}
    decks_df = spark.range(1).selectExpr("id", "'x' AS cover", "1 AS is_legal")
    build_silver(lambda table: decks_df, lakehouse.silver, ["decks"], rules)
    build_gold(lakehouse.silver.read, lakehouse.gold, ["decks"])
    assert lakehouse.gold.read("decks").dtypes == [
        ("id", "bigint"),
        ("is_legal", "boolean"),
    ]


def test_silver_rule_keep_and_drop_are_mutually_exclusive():
    with pytest.raises(ValueError):
        SilverRule(keep=["a"], drop=["b"])


def test_spawn_chain_rejects_duplicate_column_names(lakehouse):
    with pytest.raises(DuplicateColumnsError, match="created_date, modified_date"):
        build_gold(make_source_reader(), lakehouse.gold, ["spawn_chain"])


def test_failed_gold_build_preserves_existing_tables(lakehouse):
    tables = ["veteran_cards", "exile"]
    build_gold(make_silver_reader(make_source_reader()), lakehouse.gold, tables)
    failing_reader = make_source_reader(
        cards=make_raw_df("cards"), exile=with_failing_task(make_raw_df("exile"))
    )
    with pytest.raises(PublishError, match="exile"):
        build_gold(make_silver_reader(failing_reader), lakehouse.gold, tables)
    assert [lakehouse.gold.read(table).count() for table in tables] == [1, 3]


def test_flag_filters_are_views_with_all_card_columns(lakehouse):
    build_gold(make_silver_reader(make_source_reader()), lakehouse.gold, ["cards"])
    define_flag_filters(lakehouse.gold, lakehouse.reports)
    for view_df in lakehouse.reports.read_all(FLAG_TABLES).values():
        assert view_df.columns == list(CARD_COLUMNS)
        assert set(view_df.inputFiles()) == set(
            lakehouse.gold.read("cards").inputFiles()
        )


def test_legacy_row_with_invalid_value_is_repaired_and_quarantined(lakehouse):
    snapshot_df = make_raw_df(
        "cards_legacy", {"card_id": 1, "attack": 2.0}, {"card_id": 2, "attack": 2.5}
    )
    repair_legacy_snapshot(lakehouse, snapshot_df)
    assert values(lakehouse.silver.read(LEGACY_TABLE), "card_id") == [1, 2]
    expected_df = snapshot_df.where("card_id = 2").withColumn(
        "bad_columns", F.lit("attack")
    )
    assert_same_rows(lakehouse.quarantine.read(LEGACY_TABLE), expected_df)
