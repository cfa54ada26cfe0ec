from datetime import date

import pytest

from deckstrata.operators.skew import HotKeys
from deckstrata.plans.gold import GOLD_TABLES, build_gold
from deckstrata.plans.silver import build_silver
from deckstrata.plans.warehouse import (
    TablesExistError,
    TablesMissingError,
    compare_gold_layers,
    create_or_refresh_warehouse,
    create_warehouse,
    refresh_warehouse,
)
from deckstrata.sources.layer import PublishError
from tests.support.compare import assert_same_rows, values
from tests.support.source import NEXT_CARDS, get_current_versions, make_source_reader
from tests.support.tables import make_df, make_raw_df

JOINED_TABLES = ["cards", "spawnables", "exile"]


@pytest.fixture
def silver(lakehouse):
    build_silver(make_source_reader(), lakehouse.silver, JOINED_TABLES)
    return lakehouse.silver


@pytest.fixture
def warehouse(lakehouse, silver):
    create_warehouse(silver, lakehouse.warehouse, tables=["exile"])
    return lakehouse.warehouse


def test_create_rejects_existing_tables_and_leaves_warehouse_unchanged(
    silver, warehouse
):
    versions_before = get_current_versions(warehouse)
    with pytest.raises(TablesExistError, match="already: exile$"):
        create_warehouse(silver, warehouse, tables=["cards", "exile"])
    assert get_current_versions(warehouse) == versions_before


def test_refresh_requires_existing_tables(silver, warehouse):
    with pytest.raises(TablesMissingError, match="created: cards$"):
        refresh_warehouse(silver, warehouse, tables=["cards", "exile"])


def test_refresh_preserves_schema_and_inserts_by_position(silver, warehouse):
    original_dtypes = warehouse.read("exile").dtypes
    silver.publish(
        "exile", make_df("exile_card_id int, card_id int, renamed string", (1, 2, "x"))
    )
    refresh_warehouse(silver, warehouse, tables=["exile"])
    assert warehouse.read("exile").dtypes == original_dtypes
    assert_same_rows(warehouse.read("exile"), [(1, 2, "x")])


@pytest.mark.parametrize(
    "columns", ["a int, b int", "a int, b int, c string, d string"]
)
def test_refresh_fails_on_column_count_mismatch(silver, warehouse, columns):
    silver.publish("exile", make_df(columns))
    with pytest.raises(PublishError) as exc_info:
        refresh_warehouse(silver, warehouse, tables=["exile"])
    assert "INSERT_COLUMN_ARITY_MISMATCH" in str(exc_info.value.__cause__)
    assert warehouse.read("exile").count() == 3


def test_spawn_chain_created_date_is_current_date_unless_specified(
    spark, silver, warehouse
):
    today = spark.sql("SELECT current_date()").first()[0]
    create_warehouse(silver, warehouse, tables=["spawn_chain"])
    (created_date,) = set(values(warehouse.read("spawn_chain"), "created_date"))
    assert (created_date - today).days in (0, 1)
    refresh_warehouse(silver, warehouse, date(2025, 6, 1), ["spawn_chain"])
    assert (
        values(warehouse.read("spawn_chain"), "created_date") == [date(2025, 6, 1)] * 2
    )


def test_refreshed_warehouse_matches_lakehouse_gold(lakehouse, silver, warehouse):
    create_warehouse(silver, warehouse, tables=["exile_data"])
    build_silver(make_source_reader(cards=make_raw_df("cards", *NEXT_CARDS)), silver)
    create_or_refresh_warehouse(silver, warehouse)
    build_gold(silver.read, lakehouse.gold)
    assert values(warehouse.read("exile_data"), "card_id") == [9]
    matching_df = compare_gold_layers(lakehouse.gold, warehouse).filter("is_equal")
    assert values(matching_df, "table_name") == sorted(GOLD_TABLES)


@pytest.mark.usefixtures("as_if_large")
def test_comparison_detects_lakehouse_join_bug(lakehouse, monkeypatch):
    add_salt = HotKeys.deal
    monkeypatch.setattr(
        HotKeys,
        "deal",
        lambda hot_keys, df: add_salt(hot_keys, df.filter("card_id > 2")),
    )
    build_silver(make_source_reader(), lakehouse.silver)
    build_gold(lakehouse.silver.read, lakehouse.gold)
    create_warehouse(lakehouse.silver, lakehouse.warehouse)
    mismatched_df = compare_gold_layers(lakehouse.gold, lakehouse.warehouse).filter(
        "NOT is_equal"
    )
    assert values(mismatched_df, "table_name") == ["exile_data", "spawn_chain"]
