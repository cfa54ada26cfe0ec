"""Prefilter joins with a Bloom filter to avoid shuffling rows that cannot match.

A key set too large to broadcast still fits in a Bloom filter, at two bytes per key. The filter is
a small table of blocks: each key hashes to one block and sets one bit in each of its words (Putze,
Sanders and Singler, 2007). A row with any bit unset has no match and is filtered during the scan.
"""

from functools import reduce
from math import ceil
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote
from deckstrata.operators.skew import is_broadcastable, lookup_join
from deckstrata.sources.scratch import store

# At this load factor, the false positive rate is about 0.3%.
BLOCK_WORDS = 4
KEYS_PER_BLOCK = 16

# The filter is capped at 20 MB, so more keys raise the false positive rate: 5% at 20 million keys
# and 50% at USEFUL_KEYS, above which no filter is built.
MAX_BLOCKS = 500_000
USEFUL_KEYS = 60_000_000


class PrefilterResult(NamedTuple):
    """A disjoint split of the input rows, with every matching row in ``possible``."""

    possible: DataFrame
    impossible: DataFrame


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, num_keys: int
) -> PrefilterResult:
    """Split ``rows`` by whether their join key may be in ``keys``, without shuffling them.

    ``num_keys`` is an upper bound on the row count of ``keys``.
    """
    if num_keys > USEFUL_KEYS:
        return PrefilterResult(rows, rows.limit(0))
    num_blocks = min(max(ceil(num_keys / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
    common_type = (
        rows.select(column(key)).union(keys.select(column(key))).schema[0].dataType
    )

    def hash_key(df: DataFrame) -> tuple[Column, list[Column]]:
        hashed = F.xxhash64(df[quote(key)].cast(common_type))
        positions = (
            F.shiftrightunsigned(hashed, 6 * word) % 64 for word in range(BLOCK_WORDS)
        )
        masks = [
            F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
            for pos in positions
        ]
        return F.shiftrightunsigned(hashed, 6 * BLOCK_WORDS) % num_blocks, masks

    block, masks = hash_key(keys)
    words = [F.bit_or(mask).alias(f"word_{index}") for index, mask in enumerate(masks)]
    bloom = store(keys.groupBy(block.alias("block")).agg(*words)).rows

    block, masks = hash_key(rows)
    probed = rows.join(F.broadcast(bloom), block == bloom["block"], "left")
    bit_checks = (
        bloom[f"word_{index}"].bitwiseAND(mask) != 0 for index, mask in enumerate(masks)
    )
    is_hit = reduce(and_, bit_checks, bloom["block"].isNotNull())
    return PrefilterResult(
        *(probed.filter(cond).select(rows["*"]) for cond in (is_hit, ~is_hit))
    )


def sparse_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, num_keys: int, how: str
) -> DataFrame:
    """Perform a ``lookup_join`` optimised for wide rows that mostly have no match.

    Rows rejected by the Bloom filter are not shuffled, even when ``lookup`` is too large to
    broadcast. The trade-off is an extra scan of ``df`` for left and anti joins.
    """
    if is_broadcastable(num_keys):
        return lookup_join(df, lookup, key, num_keys, how)
    candidates, unmatched = prefilter_by_keys(df, lookup, key, num_keys)
    joined = lookup_join(candidates, lookup, key, num_keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)
