"""Silver-to-Gold transformations: flag filters and parent-child joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote
from deckstrata.operators.projection import require_columns, require_distinct_names
from deckstrata.operators.skew import fits_broadcast, join_many_to_one


def filter_by_flag(df: DataFrame, flag_column: str) -> DataFrame:
    """Return the rows where ``flag_column`` is true. Rows with a null flag are dropped."""
    return df.filter(column(flag_column))


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Inner join children to parents, returning parent columns and then non-key child columns.

    Null keys never match, and duplicate children are preserved. Column name collisions other than
    the join key raise an error. Parents are broadcast if small enough; otherwise the children of
    skewed keys are spread across partitions.
    """
    require_columns(parents, [key])
    require_columns(children, [key])
    cols = [
        *parents.columns,
        *(name for name in children.columns if name.lower() != key.lower()),
    ]
    require_distinct_names(cols)
    if fits_broadcast(parents):
        joined_df = children.join(F.broadcast(parents), key)
    else:
        joined_df = join_many_to_one(children, parents.hint("merge"), key)
    return joined_df.selectExpr(*map(quote, cols))
