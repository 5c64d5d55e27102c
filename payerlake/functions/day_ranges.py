"""Date intervals as a few power-of-two ranges of days, for equality joins.

A range of level ``v`` covers ``2**v`` days and starts at a multiple of ``2**v``.
Any interval splits into at most two ranges a level, and a day lies in exactly one
range of each level. Whether an interval holds a day is thus one equality join on
(level, slot), with some 40 rows for the longest interval instead of one a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days are counted from this date. Ranges of the top level hold every day up to the year 9999.
_FIRST_DAY = "0001-01-01"
TOP_LEVEL = 22


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit(_FIRST_DAY))


def _slot(day: Column, level: Column) -> Column:
    """Number of the range that holds a day: the day over the range's length, rounded down."""
    return F.call_function("shiftright", day, level)


def _range(level: Column, slot: Column) -> Column:
    return F.struct(level.alias("level"), slot.alias("slot"))


def interval_ranges(start: Column, end: Column) -> Column:
    """Array of the disjoint ranges that cover [start, end], both ends included.

    NULL if an end is NULL; empty if the interval ends before it starts.
    """
    first, after = _day(start), _day(end) + 1

    def at_level(level: Column) -> Column:
        # Whole ranges within the interval; an odd one at an edge fits in no longer range.
        low, high = -_slot(-first, level), _slot(after, level)
        return F.array(
            F.when((low < high) & (low % 2 == 1), _range(level, low)),
            F.when((low < high) & (high % 2 == 1), _range(level, high - 1)),
        )

    ranges = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TOP_LEVEL)), at_level))
    return F.when(start.isNotNull() & end.isNotNull(), F.array_compact(ranges))


def day_ranges(date: Column, levels: Column) -> Column:
    """Array of the ranges that hold ``date``, one for each of ``levels``."""
    return F.transform(levels, lambda level: _range(level, _slot(_day(date), level)))


def used_levels(ranges: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the levels among its ranges: days need no ranges of other levels."""
    return ranges.groupBy(key).agg(F.collect_set("level").alias("levels"))
