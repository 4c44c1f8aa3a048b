"""Bloom filters of bounded size over 64-bit hashes, built by Spark and tested inside tasks."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32
# A filter never takes more than 32 MB of the driver's and each worker's memory.
# Beyond 8 million rows it lets more rows through, which costs time and no result.
MOST_BITS = 2**28


def filter_of(rows: DataFrame, key: str, at_least: int = 1) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use inside tasks, of hashes that may occur in at least so many of the rows; it never misses one.

    ``key`` is a column of 64-bit hashes.  Each marks two slots, one by its low
    and one by its high half.  Spark counts the marks of each slot and packs the
    slots with enough marks into one bitmap, which goes to the workers.
    """
    bits = min(MOST_BITS, max(2**16, 2 ** (BITS_PER_ROW * max(1, rows.count()) - 1).bit_length()))
    halves = [F.col(key).bitwiseAND(bits - 1), F.shiftrightunsigned(key, 32).bitwiseAND(bits - 1)]
    full = rows.select(F.explode(F.array(*halves)).alias("slot")).groupBy("slot").count().where(F.col("count") >= at_least)
    packed = full.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("marks")
    ).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[packed["word"].to_numpy(np.int64)] = packed["marks"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def may_occur(keys: np.ndarray) -> np.ndarray:
        hit = np.ones(len(keys), bool)
        for slots in (keys & (bits - 1), (keys >> 32) & (bits - 1)):
            hit &= (shared.value[slots >> 6] >> (slots & 63)) & 1 == 1
        return hit

    return may_occur


def column_test(may_occur: Callable[[np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """The test of a filter as a function of a column."""

    @F.pandas_udf("boolean")
    def marked(keys: pd.Series) -> pd.Series:
        return pd.Series(may_occur(keys.to_numpy(np.int64)))

    return marked
