"""Dashboard measures over very large claim sets, where an estimate is enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import year_month

# A sketch of 2**15 entries: exact up to that many patients, a standard error of 0.6% beyond.
SKETCH_BITS = 15


def approx_distinct_patients_by_category(mc: DataFrame, grouper: DataFrame) -> DataFrame:
    """Estimated distinct patients with medical spend per (month, level-1 category).

    A sketch per group gives the count in one aggregation with map-side combining.
    """
    lines = mc.select(
        "claim_id",
        "claim_line_number",
        "patient_id",
        year_month(F.coalesce("claim_start_date", "claim_end_date")).alias("year_month"),
    ).filter(F.col("year_month").isNotNull())
    labels = grouper.select("claim_id", "claim_line_number", "service_category_1")
    rows = lines.join(labels, ["claim_id", "claim_line_number"], "inner").select(
        "year_month", "service_category_1", "patient_id"
    )
    keys = ["year_month", "service_category_1"]
    patients = F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", SKETCH_BITS))
    return rows.groupBy(*keys).agg(F.coalesce(patients, F.lit(0)).cast("long").alias("patients"))
