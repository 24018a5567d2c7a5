"""A size-bounded Bloom filter for pruning rows at scan time that a later join would drop."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 128
MAX_BITS_LOG2 = 27
# Bit offset into the key for each probe.
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter(NamedTuple):
    """Bloom filter with no false negatives. At the cap of ``2 ** MAX_BITS_LOG2`` bits, false positives increase."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, expected_count: int) -> Self:
        """Build a filter from a single-column DataFrame of about ``expected_count`` well-mixed 64-bit hashes."""
        num_bits = 1 << min(
            (BITS_PER_KEY * max(expected_count, 1)).bit_length(), MAX_BITS_LOG2
        )
        probes = [
            F.shiftright(keys[0], shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_cells = (
            keys.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("value"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["value"].to_numpy()
        return cls(cells)

    def select(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the set."""
        indices = np.arange(len(keys))
        for shift in _PROBE_SHIFTS:
            bit = keys.view(np.int64)[indices] >> shift & (64 * len(self.cells) - 1)
            indices = indices[self.cells[bit >> 6] >> (bit & 63) & 1 == 1]
        return indices
