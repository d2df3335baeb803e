"""A bitmap of hashed keys that lets tasks skip rows whose key cannot matter.

The bitmap has a fixed size, so it may be sent to every task. It has no false negatives: a
row it lets through by chance is dropped by the exact join that follows, so a full bitmap costs
time but never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Membership:
    """Bitmap over 64-bit keys; two bits per key."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of these (signed or unsigned) 64-bit keys may be among those put in."""
        keys = keys.astype(np.int64, copy=False).view(np.uint64)
        bits = np.uint64(len(self.words) * 64 - 1)
        found = np.ones(len(keys), dtype=bool)
        for at in (keys & bits, (keys >> np.uint64(32)) & bits):
            found &= (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)) == 1
        return found


def membership(keys: DataFrame, column: str, bits: int = 26) -> Membership:
    """Bitmap of ``2 ** bits`` bits (8 MB by default) of a column of hashed 64-bit keys.

    Each task combines its keys into words of 64 bits before the shuffle; only the words, a
    fixed number at most, reach the driver.
    """
    mask = (1 << bits) - 1
    at = F.explode(
        F.array(
            F.col(column).bitwiseAND(F.lit(mask)), F.shiftrightunsigned(F.col(column), 32).bitwiseAND(F.lit(mask))
        )
    )
    words = (
        keys.select(at.alias("at"))
        .groupBy(F.expr("shiftright(at, 6)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return Membership(out)
