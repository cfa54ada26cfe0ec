"""Conversion of small sets of metadata records, such as run results, to DataFrames."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def records_to_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a single-partition DataFrame of JSON scalar values without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct.names, record, strict=True)) for record in records]
    )
    records_array = F.from_json(
        F.lit(records_json), ArrayType(struct), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
