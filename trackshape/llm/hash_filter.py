"""Filters of fixed size over sets of 64-bit hashes, to leave rows out before a shuffle.

A filter answers "surely not in the set" or "perhaps".  Its size does not depend
on the set, so it can be sent to every task; a larger set only lets more rows
pass.  Steps that use one stay exact, because a join or a count follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from trackshape.llm.lineage import brief_shuffles

FILTER_BITS = 26


class HashFilter:
    """One bit for each value of the top ``bits`` bits of a hash."""

    def __init__(self, hashes: DataFrame, bits: int = FILTER_BITS):
        """The filter of the column ``hash`` of ``hashes``."""
        place = f"shiftrightunsigned(hash, {64 - bits})"
        with brief_shuffles(hashes.sparkSession):
            cells = (
                hashes.selectExpr(f"cast(shiftright({place}, 6) as int) as cell", f"shiftleft(1L, cast({place} % 64 as int)) as mask")
                .groupBy("cell")
                .agg({"mask": "bit_or"})
                .toArrow()
            )
        table = np.zeros(1 << bits - 6, np.int64)
        table[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
        self.bits = bits
        self.shared = hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each unsigned hash may be in the set."""
        place = hashes >> np.uint64(64 - self.bits)
        return (self.shared.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
