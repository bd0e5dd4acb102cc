"""A blocked Bloom filter over 64-bit keys, built by Spark and tested with numpy.

Each key sets a few bits inside one 64-bit block.  The filter's size is fixed by ``log2_blocks``
and not by the number of keys, so it may be broadcast whatever the keys' table holds: more keys
only let more strangers pass, and an exact join behind the filter removes those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG2_BLOCKS = 20
BITS_PER_KEY = 4


def _block(key: Column, log2_blocks: int) -> Column:
    return F.shiftrightunsigned(key, 64 - log2_blocks)


def build_filter(keys: DataFrame, column: str, log2_blocks: int = LOG2_BLOCKS) -> np.ndarray:
    """The filter of the long values in ``column``; nulls are left out.

    At most 2**log2_blocks rows of 16 bytes reach the driver (16 MB by default).
    """
    key = F.col(column)
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        place = F.shiftright(key, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    rows = (
        keys.where(key.isNotNull())
        .groupBy(_block(key, log2_blocks).alias("block"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(1 << log2_blocks, dtype=np.uint64)
    blocks[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return blocks


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are surely not in the filter."""
    keys = keys.view(np.uint64)
    shift = np.uint64(64 - int(len(blocks)).bit_length() + 1)
    own = blocks[(keys >> shift).astype(np.int64)]
    found = np.ones(len(keys), dtype=bool)
    for k in range(BITS_PER_KEY):
        found &= (own >> ((keys >> np.uint64(6 * k)) & np.uint64(63))) & np.uint64(1) == 1
    return found
