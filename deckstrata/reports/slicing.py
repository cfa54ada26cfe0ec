"""Ad hoc aggregate queries defined by report users over the Gold base tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.operators.projection import (
    find_missing_columns,
    select_columns,
    require_columns,
)
from deckstrata.operators.skew import join_many_to_one
from deckstrata.schema import CARD_KEY
from deckstrata.sources import TableReader

# Tables with a many-to-one relationship to cards on card_id.
CHILD_TABLES = ("spawnables", "exile")
RELATED_TABLES = ("cards", *CHILD_TABLES)

AGGREGATES = {
    "count": F.count,
    "distinct": F.count_distinct,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Measure:
    """One of the ``AGGREGATES`` applied to a column, or a row count if no column is given."""

    function: str = "count"
    of: str | None = None

    def __post_init__(self) -> None:
        if self.function not in AGGREGATES:
            raise ValueError(f"{self.function} is not one of {', '.join(AGGREGATES)}")

    def aggregate(self) -> Column:
        """Return the measure as an aggregate expression."""
        return AGGREGATES[self.function](column(self.of)) if self.of else F.count("*")


@dataclass(frozen=True)
class Slice:
    """A query that computes measures over ``table``, grouped by ``by``, with per-table filters.

    For a child table, ``by`` and the measures may also reference columns of the parent card.
    """

    table: str
    measures: Mapping[str, Measure]
    by: Sequence[str] = ()
    filters: Mapping[str, Column | str] = field(default_factory=dict)


def answer(read_gold: TableReader, query: Slice) -> DataFrame:
    """Evaluate a slice with bidirectional cross-filtering over the card relationship.

    A filter on cards keeps the child rows of matching cards. A filter on a child table keeps the
    cards with a matching child, along with their rows in the other child table. Rows are never
    double-counted. If no filter restricts the cards, orphaned child rows are counted under null
    card columns. Raises ``ValueError`` if a filter cannot propagate to the queried table.
    """
    cross_filters = [table for table in query.filters if table != query.table]
    if cross_filters and not {query.table, *cross_filters} <= set(RELATED_TABLES):
        raise ValueError(
            f"no relationship leads from {', '.join(cross_filters)} to {query.table}"
        )

    def read_filtered(table: str) -> DataFrame:
        return read_gold(table).filter(query.filters.get(table, "true"))

    def get_matching_cards() -> DataFrame:
        cards = read_filtered("cards")
        for table in cross_filters:
            if table in CHILD_TABLES:
                parent_keys = read_filtered(table).select(CARD_KEY).distinct()
                cards = cards.join(parent_keys, CARD_KEY, "left_semi")
        return cards

    measure_cols = [measure.of for measure in query.measures.values() if measure.of]
    required_cols = list(
        dict.fromkeys(name.lower() for name in (*query.by, *measure_cols))
    )
    df = get_matching_cards() if query.table == "cards" else read_filtered(query.table)
    card_cols = find_missing_columns(df, required_cols)
    if query.table in CHILD_TABLES and (cross_filters or card_cols):
        child_cols = [
            name for name in required_cols if name not in (CARD_KEY, *card_cols)
        ]
        df = join_many_to_one(
            select_columns(df, [CARD_KEY, *child_cols]),
            select_columns(get_matching_cards(), [CARD_KEY, *card_cols]),
            CARD_KEY,
            "inner" if cross_filters else "left",
        )
    require_columns(df, required_cols)
    return df.groupBy(*map(column, query.by)).agg(
        *(measure.aggregate().alias(name) for name, measure in query.measures.items())
    )
