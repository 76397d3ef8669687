"""Bitmask encoding for small sets, which aggregates much faster than arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a bitmask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def block_index(number: Column) -> Column:
    """Return the index of the block of 64 consecutive integers that contains `number`."""
    return F.shiftright(number.cast("long"), MASK_BITS.bit_length() - 1)


def bit_mask_in_block(number: Column) -> Column:
    """Return the bitmask for the offset of `number` within its block."""
    return bit_mask(F.pmod(number, F.lit(MASK_BITS)))
