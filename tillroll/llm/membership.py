"""A compact test of which numbers are in a column, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB at most.  Past some tens of millions of numbers more of the others pass.
_MOST_BITS = 28
_PART_BITS = 15


class Membership:
    """A bitmap that says yes to every number of a one-column table, and by
    chance to a few others, so what passes still needs an exact comparison.

    It grows with the count of numbers up to a fixed size.
    """

    def __init__(self, numbers: DataFrame) -> None:
        self.bits = min(max((32 * numbers.count()).bit_length(), _PART_BITS), _MOST_BITS)
        slot = F.shiftrightunsigned(F.col(numbers.columns[0]), 64 - self.bits)
        parts = (
            numbers.select(F.shiftright(slot, _PART_BITS).alias("part"), slot.bitwiseAND(F.lit(2**_PART_BITS - 1)).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
        )
        self.parts = {row.part: bytes(row.bits) for row in parts if row.part is not None}

    def __bool__(self) -> bool:
        return bool(self.parts)

    def table(self) -> np.ndarray:
        """The bitmap, to be opened once in each task."""
        table = np.zeros((2 ** (self.bits - _PART_BITS), 2 ** (_PART_BITS - 3)), dtype=np.uint8)
        for part, value in self.parts.items():
            table[part] = np.frombuffer(value, dtype=np.uint8)
        return table.reshape(-1)

    def among(self, table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """For each unsigned 64-bit number whether the opened table has it."""
        slots = (numbers >> np.uint64(64 - self.bits)).astype(np.int64)
        return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def test(self) -> Callable[[int], bool]:
        """The same for one signed or unsigned number at a time."""
        table, shift, mask = self.table().tobytes(), 64 - self.bits, 2**64 - 1

        def has(number: int) -> bool:
            slot = (number & mask) >> shift
            return table[slot >> 3] >> (slot & 7) & 1 == 1

        return has
