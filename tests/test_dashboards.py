"""The distinct-patient estimate is exact for small groups and within 2% otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import table
from payerlake.operators.dashboards import approx_distinct_patients_by_category


def test_estimate_accuracy(spark):
    # Made-up lines: one large group of 20,000 patients and a few small ones.
    big = spark.range(20000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("claim_id"),
        F.lit(1).alias("claim_line_number"),
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("patient_id"),
        F.to_date(F.lit("2022-01-05")).alias("claim_start_date"),
        F.lit(None).cast("date").alias("claim_end_date"),
    )
    small = table(
        spark,
        "medical_claim",
        [{"claim_id": f"S{i}", "claim_line_number": 1, "patient_id": f"Q{i % 37}", "claim_end_date": "2022-02-02"}
         for i in range(300)]
        + [{"claim_id": "N", "claim_line_number": 1, "patient_id": None, "claim_start_date": "2022-03-01"}],
    ).select("claim_id", "claim_line_number", "patient_id", "claim_start_date", "claim_end_date")
    lines = big.unionByName(small)
    grouper = lines.select("claim_id", "claim_line_number", F.lit("Outpatient").alias("service_category_1"))
    got = {r.year_month: r.patients for r in approx_distinct_patients_by_category(lines, grouper).collect()}
    assert got["202202"] == 37 and got["202203"] == 0
    assert abs(got["202201"] - 20000) / 20000 <= 0.02
