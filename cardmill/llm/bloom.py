"""Blocked Bloom filters as DataFrame expressions.

The filter is an array of 64-bit words. A key belongs to one word and sets a few of its
bits, so a test reads a single place. The number of words is fixed by the caller, and
with it the size of what every task holds; more keys than the filter has room for let
more rows pass, and an exact join afterwards removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 17  # 1 MB: about 16 bits for each of half a million keys
BITS_PER_KEY = 4


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """BITS_PER_KEY bits of a word, from a second hash."""
    second = F.xxhash64(key, F.lit("bits"))
    places = (F.call_function("shiftrightunsigned", second, F.lit(6 * i)).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_KEY))
    return reduce(Column.bitwiseOR, (F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places))


def bloom_filter(keys: DataFrame, words: int = WORDS) -> Column:
    """The filter of the only column of keys, as a scalar for might_contain."""
    key = F.col(keys.columns[0])
    own = keys.select(_word(key, words).alias("word"), _bits(key).alias("bits"))
    blank = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    merged = own.unionAll(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words")).scalar()


def might_contain(bloom: Column, key: Column, words: int = WORDS) -> Column:
    """False: key is not in the filter. A null key is in none."""
    return F.coalesce(F.get(bloom, _word(key, words)).bitwiseAND(_bits(key)) == _bits(key), F.lit(False)) & key.isNotNull()
