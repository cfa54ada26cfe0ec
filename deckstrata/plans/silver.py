"""Silver: Bronze tables cast to their declared types, without image paths or audit timestamps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from deckstrata.operators.projection import cast_columns, drop_columns, select_columns
from deckstrata.operators.repair import (
    has_widened_types,
    restore_types,
    find_unconvertible_rows,
)
from deckstrata.schema import (
    AUDIT_COLUMNS,
    CARD_COLUMNS,
    FORECAST_IMAGE_PATHS,
    SILVER_TYPES,
    SOURCE_TABLES,
    SPAWN_IMAGE_PATHS,
)
from deckstrata.session import map_concurrently
from deckstrata.sources import TableReader
from deckstrata.sources.layer import Layer
from deckstrata.sources.parquet import rebalance_for_write


@dataclass(frozen=True)
class SilverRule:
    """The column selection and types for a Silver table. Rules never add or remove rows.

    ``keep`` is strict: missing columns raise an error and new source columns are excluded. ``drop``
    is lenient: missing columns are ignored and new source columns pass through. Columns widened by
    an export are restored to their declared ``types``; ``casts`` are applied unconditionally.
    """

    keep: Sequence[str] | None = None
    drop: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.keep is not None and self.drop:
            raise ValueError("a rule has either a keep-list or a drop-list")

    def apply(self, df: DataFrame) -> DataFrame:
        """Project and cast a Bronze table to its Silver schema."""
        if self.keep is None:
            projected_df = drop_columns(df, self.drop)
        else:
            projected_df = select_columns(df, self.keep)
        return cast_columns(restore_types(projected_df, self.types), self.casts)


_COLUMNS = {
    "cards": {"keep": CARD_COLUMNS},
    "spawnables": {"drop": (*SPAWN_IMAGE_PATHS, *AUDIT_COLUMNS)},
    "forecast": {"drop": (*FORECAST_IMAGE_PATHS, *AUDIT_COLUMNS)},
    "exile": {"drop": AUDIT_COLUMNS},
    "synergy_tag_rules": {"drop": AUDIT_COLUMNS},
    "synergy_combo_rules": {"drop": AUDIT_COLUMNS},
}
SILVER_RULES = {
    table: SilverRule(**columns, types=SILVER_TYPES[table])
    for table, columns in _COLUMNS.items()
}


def make_silver_reader(
    read_bronze: TableReader, rules: Mapping[str, SilverRule] = SILVER_RULES
) -> TableReader:
    """Return a reader that applies the Silver rules on read, without materializing the result."""
    return lambda table: rules[table.lower()].apply(read_bronze(table))


def build_silver(
    read_bronze: TableReader,
    silver: Layer,
    tables: Sequence[str] = SOURCE_TABLES,
    rules: Mapping[str, SilverRule] = SILVER_RULES,
) -> None:
    """Replace the Silver tables. If any table violates its rule, none is replaced."""
    silver.publish_all(
        map_concurrently(silver.spark, make_silver_reader(read_bronze, rules), tables)
    )


def quarantine_unconvertible(
    read_bronze: TableReader,
    quarantine: Layer,
    rules: Mapping[str, SilverRule] = SILVER_RULES,
) -> None:
    """Copy raw rows with values that fail the Silver type conversion to ``<table>_unconvertible``.

    Tables that already have their declared types are not scanned; earlier results are just cleared.
    """

    def check_table(table: str) -> None:
        bronze_df = read_bronze(table)
        types = rules[table].types
        quarantine_table = f"{table}_unconvertible"
        if has_widened_types(bronze_df, types) or quarantine.exists(quarantine_table):
            quarantine.publish(
                quarantine_table,
                rebalance_for_write(find_unconvertible_rows(bronze_df, types)),
            )

    map_concurrently(quarantine.spark, check_table, rules)
