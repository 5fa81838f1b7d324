"""A set of longs in a fixed number of bits, for tasks to look into.

Tasks use it to leave out early what cannot matter later: it never misses a
member, and takes a few other values for members.  The more values it holds,
the more others it lets pass; results don't depend on that, only the work does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a set (4 MB), whatever it holds.
BITS = 25


def _place(value: Column) -> Column:
    folded = value.bitwiseXOR(F.shiftrightunsigned(value, BITS)).bitwiseXOR(F.shiftrightunsigned(value, 2 * BITS))
    return folded.bitwiseAND(F.lit((1 << BITS) - 1))


class Members:
    """The set of the non-null values of the long column ``value``."""

    def __init__(self, values: DataFrame, value: str):
        place = _place(F.col(value)) + 1  # Spark numbers the bits of its bitmaps from 1
        pieces = (
            values.where(F.col(value).isNotNull())
            .groupBy((F.bitmap_bucket_number(place) - 1).alias("piece"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
            .collect()
        )
        bits = np.zeros((1 << BITS) // 8, np.uint8)
        for piece in pieces:
            start = piece["piece"] * len(piece["bits"])
            bits[start : start + len(piece["bits"])] = np.frombuffer(piece["bits"], np.uint8)
        self._bits = values.sparkSession.sparkContext.broadcast(bits)

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Whether each value may be a member."""
        x = values.view(np.uint64)
        x = (x ^ (x >> np.uint64(BITS)) ^ (x >> np.uint64(2 * BITS))) & np.uint64((1 << BITS) - 1)
        x = x.astype(np.int64)
        return (self._bits.value[x >> 3] >> (x & 7).astype(np.uint8)) & 1 == 1
