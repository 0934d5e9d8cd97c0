"""Dyadic intervals (aligned blocks of 1, 2, 4, ... minutes) that turn range conditions into equi-joins on block ID.

A minute is in a range if and only if a block containing it is part of the range's decomposition, in which case exactly
one block matches. Aggregating per block therefore counts the rows in a range without a row-level range join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, shiftright, when

_LEVELS_PER_ID = 32


def block_ids_containing(minute: Column, range_length: int) -> Column:
    """Return the IDs of the blocks containing `minute`, one per block size that fits in `range_length` minutes."""
    return array(
        *[
            _block_id(shiftright(minute, level), level)
            for level in range(range_length.bit_length())
        ]
    )


def block_ids_covering_range(start_minute: Column, range_length: int) -> Column:
    """Return the IDs of the minimal set of blocks that exactly covers [start_minute, start_minute + range_length)."""
    block_ids = []
    for level in range(range_length.bit_length()):
        start = shiftright(start_minute + (2**level - 1), level)
        stop = shiftright(start_minute + range_length, level)
        # At each level, only the first and last blocks can have a sibling that is not fully inside the range.
        block_ids.append(
            when((start < stop) & (start.bitwiseAND(1) == 1), _block_id(start, level))
        )
        block_ids.append(
            when((start < stop) & (stop.bitwiseAND(1) == 1), _block_id(stop - 1, level))
        )
    return array_compact(array(*block_ids))


def _block_id(block_index: Column, level: int) -> Column:
    return block_index * _LEVELS_PER_ID + level
