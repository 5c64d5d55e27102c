"""What claims cost in the end: settled claim lines and completed service months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.operators.core import MONEY_SUM

AMOUNTS = ["paid_amount", "allowed_amount", "charge_amount", "total_cost_amount"]
LINE_KEY = ["claim_id", "claim_line_number", "patient_id"]


def net_claim_lines(mc: DataFrame) -> DataFrame:
    """One row per claim line with its amounts summed over original, reversal and adjustments.

    Identical rows count once. They are found by a 128-bit digest of all columns, so
    only the key, the amounts and the digest are shuffled, not 137 columns. A row that
    lacks a part of its key can't be matched to others and stays on its own.
    """
    columns = [F.col(c) for c in mc.columns]
    # xxhash64 passes over NULLs, so the flags tell apart rows whose NULLs are in different columns.
    parts = [*columns, *(c.isNull() for c in columns)]
    digest = F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    rows = mc.select(*LINE_KEY, *AMOUNTS, "paid_date", digest.alias("_digest")).distinct()
    unmatched = F.col("claim_id").isNull() | F.col("claim_line_number").isNull() | F.col("patient_id").isNull()
    net = (
        rows.groupBy(*LINE_KEY, F.when(unmatched, F.col("_digest")).alias("_own"))
        .agg(
            *[F.sum(c).cast(MONEY_SUM).alias(c) for c in AMOUNTS],
            F.count(F.lit(1)).alias("versions"),
            F.min("paid_date").alias("first_paid_date"),
            F.max("paid_date").alias("last_paid_date"),
        )
        .drop("_own")
    )
    settled_to_zero = F.greatest(*[F.abs(c) for c in AMOUNTS]) == 0
    return net.withColumn("reversed", (F.col("versions") > 1) & F.coalesce(settled_to_zero, F.lit(False)))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def claims_completion(mc: DataFrame, rx: DataFrame, as_of: date = date(2023, 12, 1)) -> DataFrame:
    """Chain-ladder estimate of each service month's final paid cost, as known at the end of ``as_of``'s month.

    Claims are first summed per service month and month of payment; everything after
    that works on one row per pair of months.
    """
    last = as_of.year * 12 + as_of.month - 1
    paid = mc.select(F.lit("medical").alias("source"), F.coalesce("claim_start_date", "claim_end_date").alias("day"), "paid_date", "paid_amount")
    paid = paid.unionByName(rx.select(F.lit("pharmacy").alias("source"), F.col("dispensing_date").alias("day"), "paid_date", "paid_amount"))
    sums = (
        paid.dropna()
        .select("source", _month(F.col("day")).alias("month"), _month(F.col("paid_date")).alias("known"), "paid_amount")
        .where(F.col("month") <= last)
        .groupBy("source", "month", F.greatest(F.col("known") - F.col("month"), F.lit(0)).alias("age"))
        .agg(F.sum("paid_amount").alias("paid"))
    )
    months = sums.groupBy("source", "month").agg(F.sum("paid").alias("actual_total"))
    ages = months.select("source", "month", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("month"))).alias("age"))
    by_age = Window.partitionBy("source", "month").orderBy("age")
    triangle = (
        ages.join(sums, ["source", "month", "age"], "left")
        .withColumn("known_paid", F.sum(F.coalesce("paid", F.lit(0))).over(by_age))
        .withColumn("next_paid", F.lead("known_paid").over(by_age))
    )
    earlier = F.sum(F.when(F.col("next_paid").isNotNull(), F.col("known_paid"))).cast("double")
    growth = triangle.groupBy("source", "age").agg(
        F.when(earlier > 0, F.sum("next_paid").cast("double") / earlier).otherwise(F.lit(1.0)).alias("growth")
    )
    later = Window.partitionBy("source").orderBy(F.desc("age"))
    factors = growth.select("source", "age", F.product("growth").over(later).alias("development_factor"))
    now = triangle.where(F.col("age") == F.lit(last) - F.col("month")).select("source", "month", "age", "known_paid")
    year, month = F.floor(F.col("month") / 12), F.col("month") % 12 + 1
    return (
        now.join(factors, ["source", "age"])
        .join(months, ["source", "month"])
        .select(
            "source",
            F.format_string("%04d%02d", year, month).alias("service_month"),
            F.col("known_paid").cast(MONEY_SUM).alias("paid_to_date"),
            "development_factor",
            (F.col("known_paid").cast("double") * F.col("development_factor")).alias("estimated_total"),
            F.col("actual_total").cast(MONEY_SUM).alias("actual_total"),
        )
    )
