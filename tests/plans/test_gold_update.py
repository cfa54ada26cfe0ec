import pytest
from pyspark.sql import functions as F

from deckstrata.plans.gold import GOLD_TABLES, build_gold, gold_table
from deckstrata.plans.gold_update import (
    CHANGE_LIST_TABLE,
    TABLE_DEPENDENCIES,
    ColumnsChangedError,
    update_gold,
)
from deckstrata.plans.silver import make_silver_reader
from deckstrata.schema import CARD_FLAGS
from deckstrata.sources.layer import PublishError
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, values
from tests.support.source import SOURCE, get_current_versions, make_source_reader
from tests.support.tables import make_raw_df, with_failing_task

# Insert a child row for card 1, delete the null-key orphan, and update card 2's also_used_by nation.
NEXT_CHILDREN = {
    "spawnables": [*SOURCE["spawnables"][:-1], {"card_id": 1, "spawn_attack": 5}],
    "exile": [{"card_id": 2, "also_used_by": "West"}, *SOURCE["exile"][1:]],
}
EXPECTED_CHANGES = [
    ("first", "spawnables", 1, 0, 1, 3),
    ("first", "spawnables", None, 1, 0, 0),
    ("first", "spawn_chain", 1, 0, 1, 3),
    ("first", "exile", 2, 1, 1, 1),
    ("first", "exile_data", 2, 1, 1, 1),
]


def silver_of(**rows_by_table):
    return make_silver_reader(
        make_source_reader(
            **{
                table: make_raw_df(table, *rows)
                for table, rows in rows_by_table.items()
            }
        )
    )


def assert_matches_full_build(gold, read_silver):
    for table in GOLD_TABLES:
        expected_df = gold_table(read_silver, table)
        assert gold.read(table).dtypes == expected_df.dtypes
        assert_same_rows(gold.read(table), expected_df)


@pytest.fixture
def gold(lakehouse):
    build_gold(silver_of(), lakehouse.gold)
    return lakehouse.gold


@pytest.mark.usefixtures("at_any_size")
def test_incremental_update_matches_full_build_and_rerun_is_noop(lakehouse):
    tables = generate_edge_case_tables()
    child_tables = {table: tables[table] for table in ("spawnables", "exile")}
    previous_child_tables = {
        table: records[::2] for table, records in child_tables.items()
    }
    build_gold(
        silver_of(cards=tables["cards_previous"], **previous_child_tables),
        lakehouse.gold,
    )

    read_current = silver_of(cards=tables["cards"], **child_tables)
    changes = update_gold(lakehouse, "first", read_current).collect()
    assert_matches_full_build(lakehouse.gold, read_current)

    versions_after_update = get_current_versions(lakehouse.gold)
    assert update_gold(lakehouse, "first", read_current).isEmpty()
    assert get_current_versions(lakehouse.gold) == versions_after_update
    assert_same_rows(lakehouse.audit.read(CHANGE_LIST_TABLE).drop("run_id"), changes)


@pytest.mark.usefixtures("at_any_size")
def test_update_preserves_unaffected_rows_when_most_cards_change(lakehouse):
    flags = dict.fromkeys(CARD_FLAGS, True)
    child_tables = dict.fromkeys(
        ("spawnables", "exile"), [{"card_id": n % 10} for n in range(20)]
    )
    read_previous = silver_of(
        cards=[{"card_id": n, **flags} for n in range(10)], **child_tables
    )
    build_gold(read_previous, lakehouse.gold)
    stored_tables = lakehouse.gold.read_all(TABLE_DEPENDENCIES)
    marked_tables = {
        table: df.withColumn("status", F.lit("mark"))
        for table, df in stored_tables.items()
    }
    lakehouse.gold.publish_all(marked_tables)

    cards = [{"card_id": n, "attack": 1 if n > 1 else None, **flags} for n in range(10)]
    update_gold(lakehouse, "first", silver_of(cards=cards, **child_tables))
    for table, df in lakehouse.gold.read_all(TABLE_DEPENDENCIES).items():
        unaffected_ids = [0, 0, 1, 1] if len(TABLE_DEPENDENCIES[table]) == 2 else [0, 1]
        assert values(df.filter("status = 'mark'"), "card_id") == unaffected_ids


def test_failed_update_leaves_gold_unchanged(lakehouse, gold, monkeypatch):
    versions_before = get_current_versions(gold)
    original_write = gold.write_versions

    def write_with_failure(tables):
        return original_write(tables | {"exile": with_failing_task(tables["exile"])})

    monkeypatch.setattr(gold, "write_versions", write_with_failure)
    with pytest.raises(PublishError):
        update_gold(lakehouse, "first", silver_of(**NEXT_CHILDREN))
    assert get_current_versions(gold) == versions_before
    assert not lakehouse.audit.exists(CHANGE_LIST_TABLE)


def test_new_columns_require_full_build(lakehouse, gold):
    extra_column_df = make_raw_df("spawnables").withColumn("note", F.lit("new"))
    with pytest.raises(ColumnsChangedError, match="spawnables"):
        update_gold(
            lakehouse,
            "first",
            make_silver_reader(make_source_reader(spawnables=extra_column_df)),
        )
