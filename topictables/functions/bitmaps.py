"""Offset sets stored as bitmaps, with 64 consecutive offsets per word.

Grouping by word and combining the bits deduplicates redelivered records before the shuffle, and leaves
one row to shuffle for every 64 records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright, zeroifnull


def word_index(offset_col: str = "kafka_offset") -> Column:
    """Return the index of the 64-bit word that contains the offset."""
    return shiftright(offset_col, 6)


def bit_mask(offset_col: str = "kafka_offset") -> Column:
    """Return a mask with only the offset's bit set."""
    return expr(f"shiftleft(1L, int(`{offset_col}` & 63))")


def mask_from(offset_col: str) -> Column:
    """Return a mask with the offset's bit and all higher bits set."""
    return expr(f"shiftleft(-1L, int(`{offset_col}` & 63))")


def mask_through(offset_col: str) -> Column:
    """Return a mask with the offset's bit and all lower bits set."""
    return expr(f"shiftrightunsigned(-1L, 63 - int(`{offset_col}` & 63))")


def has_bit(word_col: str, offset_col: str = "kafka_offset") -> Column:
    """Check whether the offset's bit is set in `word_col`. A null word is treated as zero."""
    return zeroifnull(word_col).bitwiseAND(bit_mask(offset_col)) != 0
