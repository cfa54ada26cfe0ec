import pytest

from deckstrata.plans.gold import gold_table
from deckstrata.plans.silver import make_silver_reader
from deckstrata.quality.children import audit_join_losses
from tests.support.compare import assert_same_rows
from tests.support.source import make_source_reader


@pytest.mark.usefixtures("at_any_size")
def test_every_child_row_is_either_in_gold_or_in_quarantine(lakehouse):
    tables = {
        table: make_source_reader()(table) for table in ("cards", "spawnables", "exile")
    }
    audit_join_losses(tables, lakehouse.quarantine)

    quarantined = lakehouse.quarantine.read_all(["spawnables", "exile"])
    assert_same_rows(
        quarantined["spawnables"].select("card_id", "spawn_attack", "reason"),
        [
            (2, 2, "flag_false"),
            (3, 2, "flag_null"),
            (9, 2, "unknown_card"),
            (None, 2, "null_key"),
        ],
    )
    for table, joined_table in {
        "spawnables": "spawn_chain",
        "exile": "exile_data",
    }.items():
        assert quarantined[table].columns == [*tables[table].columns, "reason"]
        gold_df = gold_table(make_silver_reader(tables.get), joined_table)
        assert quarantined[table].count() + gold_df.count() == tables[table].count()
