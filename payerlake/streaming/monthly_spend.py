"""Running paid and allowed totals per service month from streamed claim lines.

Medical and pharmacy lines are streamed, tagged with their source and service
month, and aggregated per (source, month). The state holds one row per month,
so late lines for an old month simply update it; no watermark drops them.
Each micro-batch writes its updated months into a folder named after the
batch id (a replay overwrites it), and the current totals are the latest
row per month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.functions.codes import year_month
from payerlake.sources.inputs import conform
from payerlake.sources.schemas import SCHEMAS

MONEY_SUM = T.DecimalType(28, 2)


def _stream(spark: SparkSession, landing: str, name: str) -> DataFrame:
    return conform(spark.readStream.schema(SCHEMAS[name]).parquet(landing), name)


def spend_lines(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """(source, year_month, paid, allowed) per line of both streams."""
    med = medical.select(
        F.lit("medical").alias("source"),
        year_month(F.coalesce("claim_start_date", "claim_end_date")).alias("year_month"),
        "paid_amount",
        "allowed_amount",
    )
    rx = pharmacy.select(
        F.lit("pharmacy").alias("source"),
        year_month(F.col("dispensing_date")).alias("year_month"),
        "paid_amount",
        "allowed_amount",
    )
    return med.unionByName(rx)


def monthly_totals(lines: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    return lines.groupBy("source", "year_month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.coalesce("paid_amount", zero)).cast(MONEY_SUM).alias("paid"),
        F.sum(F.coalesce("allowed_amount", zero)).cast(MONEY_SUM).alias("allowed"),
    )


def start_monthly_spend(
    spark: SparkSession, medical_landing: str, pharmacy_landing: str, out: str, available_now: bool = True
):
    medical = _stream(spark, medical_landing, "medical_claim")
    pharmacy = _stream(spark, pharmacy_landing, "pharmacy_claim")
    totals = monthly_totals(spend_lines(medical, pharmacy))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "totals", f"batch_id={batch_id}"))

    q = (
        totals.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "totals"))
        .outputMode("update")
    )
    if available_now:
        q = q.trigger(availableNow=True)
    return q.start()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per (source, month)."""
    rows = spark.read.parquet(os.path.join(out, "totals"))
    latest = rows.groupBy("source", "year_month").agg(
        F.max_by(F.struct("lines", "paid", "allowed"), "batch_id").alias("_t")
    )
    return latest.select("source", "year_month", "_t.lines", "_t.paid", "_t.allowed")


def run_monthly_spend(
    spark: SparkSession, medical_landing: str, pharmacy_landing: str, out: str
) -> DataFrame:
    q = start_monthly_spend(spark, medical_landing, pharmacy_landing, out)
    q.awaitTermination()
    return current_totals(spark, out)
