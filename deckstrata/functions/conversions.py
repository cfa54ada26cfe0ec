"""Convert values widened by an export tool back to their declared types."""

from dataclasses import dataclass

from deckstrata.functions.names import quote


@dataclass(frozen=True)
class Conversion:
    """SQL templates over ``{value}``: validity check, converted value and missing-value check."""

    converts: str
    result: str
    absent: str = "{value} IS NULL"

    def value_sql(self, col_name: str) -> str:
        """Return SQL that converts the column, yielding null for missing or invalid values."""
        return f"CASE WHEN {self.converts} THEN {self.result} END".format(
            value=quote(col_name)
        )

    def is_bad_sql(self, col_name: str) -> str:
        """Return a SQL predicate matching values that are present but cannot be converted."""
        return f"NOT ({self.absent}) AND NOT ({self.converts})".format(
            value=quote(col_name)
        )


NUMBER_TO_INT = Conversion(
    converts="{value} = rint({value}) AND {value} BETWEEN -2147483648 AND 2147483647",
    result="CAST({value} AS int)",
    absent="{value} IS NULL OR isnan({value})",
)

# Doubles lose integer precision beyond 2^53, so the original value cannot be recovered.
NUMBER_TO_BIGINT = Conversion(
    converts="{value} = rint({value}) AND {value} BETWEEN -9007199254740991 AND 9007199254740991",
    result="CAST({value} AS bigint)",
    absent="{value} IS NULL OR isnan({value})",
)

NUMBER_TO_BOOLEAN = Conversion(
    converts="{value} IN (0, 1)",
    result="{value} = 1",
    absent="{value} IS NULL OR isnan({value})",
)

# `div` truncates towards zero, so subtract a microsecond on a negative remainder to round down.
NANOSECONDS_TO_TIMESTAMP = Conversion(
    converts="true",
    result="timestampadd(MICROSECOND, {value} div 1000 - IF({value} % 1000 < 0, 1, 0),"
    " TIMESTAMP_NTZ '1970-01-01 00:00:00')",
)

# pandas writes an all-null column without a type, and Spark reads it as int or void.
ONLY_NULLS = Conversion(converts="false", result="NULL")

# Conversions keyed by (actual type, declared type).
CONVERSIONS = {
    ("double", "int"): NUMBER_TO_INT,
    ("bigint", "int"): NUMBER_TO_INT,
    ("double", "bigint"): NUMBER_TO_BIGINT,
    ("int", "bigint"): NUMBER_TO_BIGINT,
    ("int", "boolean"): NUMBER_TO_BOOLEAN,
    ("bigint", "boolean"): NUMBER_TO_BOOLEAN,
    ("double", "boolean"): NUMBER_TO_BOOLEAN,
    ("bigint", "timestamp_ntz"): NANOSECONDS_TO_TIMESTAMP,
    ("int", "string"): ONLY_NULLS,
    ("int", "timestamp_ntz"): ONLY_NULLS,
    **{("void", dtype): ONLY_NULLS for dtype in ("int", "bigint", "boolean", "string")},
}
