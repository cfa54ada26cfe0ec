"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckstrata.functions.names import column


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
