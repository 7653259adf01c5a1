"""A bounded-size Bloom filter for broadcasting arbitrarily large sets of hashes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table holds between 2 and 2**22 64-bit words, about four per hash until it reaches the cap.
_MOST_ADDRESS_BITS, _SPARE_ADDRESS_BITS = 22, 2
# Offsets of the 6-bit hash fields that each select one bit in the hash's word.
_BIT_SHIFTS = (36, 30, 24, 18)


class BlockedBloomFilter:
    """A blocked Bloom filter of at most 32 MB, with false positives but no false negatives.

    ``hashes`` is a materialized DataFrame with one bigint column. Saturating the filter does not
    affect results as long as false positives only cost extra work.
    """

    def __init__(self, hashes: DataFrame) -> None:
        address_bits = min(
            hashes.count().bit_length() + _SPARE_ADDRESS_BITS, _MOST_ADDRESS_BITS
        )
        self._shift = 64 - address_bits
        mask_expr = " | ".join(
            f"(1L << int(hash >>> {shift} & 63))" for shift in _BIT_SHIFTS
        )
        hashes_by_address = hashes.toDF("hash").groupBy(
            F.shiftrightunsigned("hash", self._shift)
        )
        addresses, masks = (
            hashes_by_address.agg(F.bit_or(F.expr(mask_expr))).toArrow().columns
        )
        table = np.zeros(1 << address_bits, np.int64)
        table[addresses.to_numpy()] = masks.to_numpy()
        self._table = hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false only for hashes definitely not in the set."""
        words = self._table.value.take((hashes >> self._shift).view(np.int64))
        candidates = np.flatnonzero(words != 0)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        maybe_present = np.zeros(len(hashes), bool)
        maybe_present[candidates] = True
        return maybe_present
