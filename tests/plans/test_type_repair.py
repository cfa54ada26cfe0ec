"""Test pandas-written snapshots in the daily run and edit processing."""

from datetime import datetime

import pandas as pd
import pytest

from deckstrata.plans.edits import CURRENT_TABLE, apply_edits, seed_catalogue
from deckstrata.sources.layer import Layer
from deckstrata.sources.storage import StorageConfig
from tests.support.tables import get_column_types

EDITED_AT = datetime(2025, 5, 1, 12, 0, 0, 7)


def write_with_pandas(output_dir, table, **columns):
    snapshot_pdf = pd.DataFrame(dict.fromkeys(get_column_types(table)) | columns)
    snapshot_pdf.to_parquet(output_dir / f"{table}.parquet")


def test_table_names_are_qualified_with_configured_catalog(spark):
    layer = Layer(spark, "gold", "unused", storage=StorageConfig(catalog="lake"))
    assert layer.name_of("cards") == "`lake`.`gold`.`cards`"
