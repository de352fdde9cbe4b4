"""A filter of fixed size, whatever the input, that tells which rows may have one of many ids.

Every task gets it, so rows that no join would keep need not be shuffled for the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_BITS = 26                 # of the number of slots


def slot(key: Column) -> Column:
    """The slot of a ``long`` id."""
    return F.pmod(F.xxhash64(key), F.lit(1 << ID_BITS))


def marked_slots(ids: DataFrame, key: str = "id") -> np.ndarray:
    """The filter in which the slots of all ``ids`` are set."""
    marked = np.zeros((1 << ID_BITS - 15, 4096), dtype=np.uint8)
    slots = ids.select(slot(F.col(key)).alias("slot")).groupBy(F.shiftright("slot", 15).alias("part"))
    for row in slots.agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits")).collect():
        marked[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return marked.ravel()


def is_marked(marked: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (marked[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
