"""Row-level expressions over multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deckstrata.functions.names import quote, text_literal

# Spark's JSON defaults drop null fields and truncate timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(columns: Sequence[str]) -> Column:
    """Hash the full column values with SHA-256, giving 32 bytes to shuffle instead of a wide row.

    Nulls, empty strings and column boundaries are all encoded, so two rows share a digest
    only if they match under null-safe equality.
    """
    fields = ", ".join(
        f"{quote(name)} AS `{index}`" for index, name in enumerate(columns)
    )
    return F.unhex(F.sha2(F.to_json(F.expr(f"struct({fields})"), _LOSSLESS_JSON), 256))


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true, in input order."""
    labels = ", ".join(
        f"IF({condition}, {text_literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return F.expr(f"array_compact(CAST(array({labels}) AS array<string>))")


def join_labels(labels: Column) -> Column:
    """Join an array of labels with commas, returning null if there are none."""
    return F.nullif(F.array_join(labels, ","), F.lit(""))
