"""Rows of a large table whose key is in a smaller one, without shuffling the large table whole.

A semi-join sends every wide row through the shuffle once the keys are too many to
broadcast. Here each key first sets one of ``2**26`` bits, which are broadcast 64 to a
number: a million numbers at most, however many keys there are. Rows whose bit is
not set leave before the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose non-NULL ``key`` is in ``keys``, each as often as it occurs."""
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    word, within = F.shiftright(place, 6), (place % 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), within)
    words = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    # Spark would move the exact join ahead of an inner join, but not ahead of another semi-join.
    likely = rows.join(F.broadcast(words), (word == F.col("_word")) & (F.getbit("_bits", within) == 1), "left_semi")
    return likely.join(keys, key, "left_semi").select(*rows.columns)
