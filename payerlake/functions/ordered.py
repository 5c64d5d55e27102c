"""Ordered scans over a patient's rows that stay balanced under skew.

A plain ``Window.partitionBy(patient).orderBy(...)`` sends every row of one
patient to one task. Claims data has placeholder patients holding a large
share of all rows, so these helpers split each partition by a *bucket*: an
integer that grows with the sort order (a day number). Each bucket is scanned
on its own, and a small per-bucket table (one row per patient and day) carries
values from earlier or later buckets. Results equal the single-window scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Day numbers are counted from this date; NULL dates sort after every real day.
_EPOCH = "1900-01-01"
NULL_DAY = 10_000_000


def day_bucket(date_col: Column, fallback: Column | None = None) -> Column:
    """Integer bucket that sorts like ``date_col`` ascending with NULLs last.

    When the date is NULL the optional ``fallback`` date orders rows within the
    NULL range, so the NULL-date rows also spread over buckets.
    """
    day = F.datediff(date_col, F.lit(_EPOCH))
    tail = F.lit(NULL_DAY)
    if fallback is not None:
        tail = tail + F.coalesce(F.datediff(fallback, F.lit(_EPOCH)), F.lit(NULL_DAY))
    return F.coalesce(day, tail)


def sort_key(*cols: Column) -> Column:
    """A struct that orders ascending by each column with NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def _bucket_table(df: DataFrame, part: Sequence[str], bucket: str, aggs: list[Column]) -> DataFrame:
    return df.groupBy(*part, bucket).agg(*aggs)


def running_max(
    df: DataFrame, part: Sequence[str], bucket: str, key: str, value: str, out: str
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``part`` up to this row.

    Rows are ordered by (``bucket``, ``key``); ``key`` must be unique within
    ``part``. ``part`` columns must be non-NULL.
    """
    local = Window.partitionBy(*part, bucket).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_local_max", F.max(value).over(local))
    buckets = _bucket_table(df, part, bucket, [F.max(value).alias("_bucket_max")])
    before = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*part, bucket, F.max("_bucket_max").over(before).alias("_prior_max"))
    return (
        rows.join(buckets, [*part, bucket], "left")
        .withColumn(out, F.greatest(F.col("_local_max"), F.col("_prior_max")))
        .drop("_local_max", "_prior_max")
    )


def first_at_or_after(
    df: DataFrame, part: Sequence[str], bucket: str, key: str, value: str, out: str
) -> DataFrame:
    """Add ``out`` = the first non-NULL ``value`` at or after this row in (bucket, key) order."""
    local = Window.partitionBy(*part, bucket).orderBy(key).rowsBetween(0, Window.unboundedFollowing)
    rows = df.withColumn("_local_first", F.first(value, ignorenulls=True).over(local))
    buckets = _bucket_table(
        df,
        part,
        bucket,
        [F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(key))).alias("_bucket_first")],
    )
    after = Window.partitionBy(*part).orderBy(bucket).rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.select(
        *part, bucket, F.first("_bucket_first", ignorenulls=True).over(after).alias("_later_first")
    )
    return (
        rows.join(buckets, [*part, bucket], "left")
        .withColumn(out, F.coalesce(F.col("_local_first"), F.col("_later_first")))
        .drop("_local_first", "_later_first")
    )


def next_row(
    df: DataFrame, part: Sequence[str], bucket: str, key: str, value: str, out: str
) -> DataFrame:
    """Add ``out`` = ``value`` (a non-NULL struct) of the next row in (bucket, key) order."""
    local = Window.partitionBy(*part, bucket).orderBy(key)
    rows = df.withColumn("_local_next", F.lead(value, 1).over(local))
    buckets = _bucket_table(df, part, bucket, [F.min_by(F.col(value), F.col(key)).alias("_bucket_first")])
    following = Window.partitionBy(*part).orderBy(bucket)
    buckets = buckets.select(*part, bucket, F.lead("_bucket_first", 1).over(following).alias("_next_first"))
    return (
        rows.join(buckets, [*part, bucket], "left")
        .withColumn(out, F.coalesce(F.col("_local_next"), F.col("_next_first")))
        .drop("_local_next", "_next_first")
    )
