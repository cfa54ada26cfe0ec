"""Arrow UDF helpers for running NumPy code over texts in small chunks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import deckstrata.llm

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(deckstrata.llm)

# Sized so that a chunk's arrays fit in the CPU cache.
CHUNK_CHARS = 200_000


def make_text_udf(
    batch_func: Callable[[list[str]], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Wrap a batch function that returns one value per text as an Arrow UDF.

    Nulls are treated as empty strings. Working memory scales with ``CHUNK_CHARS`` or the longest
    text, whichever is larger.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_func(chunk), arrow_type) for chunk in _chunk_texts(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return lambda text: text_udf(F.make_valid_utf8(text))


def _chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    chunk, char_count = [], 0
    for value in texts:
        chunk.append(value.as_py() or "")
        char_count += len(chunk[-1])
        if char_count >= CHUNK_CHARS:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
