"""Reports that bring several marts together: patients, stays, readmissions and risk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.operators.core import MONEY_SUM


def readmission_rates(summary: DataFrame) -> DataFrame:
    """30-day readmission rates per month of discharge and specialty cohort, over index admissions."""
    n = F.col("index_admissions")
    return (
        summary.where("index_admission_flag = 1")
        .groupBy(F.date_format("discharge_date", "yyyyMM").alias("discharge_month"), "specialty_cohort")
        .agg(
            F.count(F.lit(1)).alias("index_admissions"),
            F.count_if(F.col("readmit_30_flag") == 1).alias("readmissions_30"),
            F.count_if(F.col("unplanned_readmit_30_flag") == 1).alias("unplanned_readmissions_30"),
        )
        .withColumn("readmission_rate", F.col("readmissions_30") / n)
        .withColumn("unplanned_readmission_rate", F.col("unplanned_readmissions_30") / n)
    )


def risk_score_summary(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Mean risk scores per enrollment status and original reason for entitlement.

    A patient who is both a new and a continuing enrollee counts in both groups.
    """
    segments = members.select("patient_id", "enrollment_status", "orec").distinct()
    means = [F.avg(c).cast("double").alias(f"mean_{c}") for c in ("raw_risk_score", "normalized_risk_score", "payment_risk_score")]
    return (
        scores.join(segments, "patient_id")
        .groupBy("payment_year", "enrollment_status", "orec")
        .agg(F.count(F.lit(1)).alias("patients"), *means)
    )


def inpatient_stay_cost(mc: DataFrame, encounter_dates: DataFrame, stitched: DataFrame, professional: DataFrame) -> DataFrame:
    """Facility and professional cost of each acute inpatient stay, every claim line counted once.

    Claims are summed before they meet their stay. Professional claims that fit no
    stay, or several, belong to none.
    """
    claim, stay = ["patient_id", "claim_id"], ["patient_id", "encounter_id"]
    facility = stitched.where("encounter_id IS NOT NULL").select(*claim, "encounter_id").distinct()
    matched = professional.where("encounter_count = 1").select(*claim, "encounter_id").join(facility, claim, "left_anti")
    claims = facility.withColumn("_facility", F.lit(True)).unionByName(matched.withColumn("_facility", F.lit(False)))
    amounts = mc.groupBy(*claim).agg(F.sum("paid_amount").alias("_paid"), F.sum("allowed_amount").alias("_allowed"))
    inside, outside = F.col("_facility"), ~F.col("_facility")
    costs = (
        claims.join(amounts, claim)
        .groupBy(*stay)
        .agg(
            F.count_if(inside).alias("facility_claims"),
            F.count_if(outside).alias("professional_claims"),
            F.sum(F.when(inside, F.col("_paid"))).alias("facility_paid"),
            F.sum(F.when(outside, F.col("_paid"))).alias("professional_paid"),
            F.sum("_paid").alias("total_paid"),
            F.sum("_allowed").alias("total_allowed"),
        )
    )
    counts = ["facility_claims", "professional_claims"]
    money = ["facility_paid", "professional_paid", "total_paid", "total_allowed"]
    return encounter_dates.join(costs, stay, "left").select(
        *stay,
        "encounter_start_date",
        "encounter_end_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in money],
    )


def patient_summary(
    patients: DataFrame,
    months: DataFrame,
    mc: DataFrame,
    rx: DataFrame,
    stays: DataFrame,
    services: DataFrame,
    readmissions: DataFrame,
    chronic: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """One row per patient of any input, with enrollment, cost, use, conditions and risk.

    Every measure is summed per patient on its own; the results are stacked and summed
    again, so no join multiplies claims and a patient missing from a mart keeps zeros.
    """
    line = ["claim_id", "claim_line_number", "claim_type"]
    emergency = services.where("service_category_2 = 'Emergency Department'").select(*line).distinct()
    emergency_days = mc.where("claim_start_date IS NOT NULL").join(emergency, line, "left_semi").select("patient_id", "claim_start_date").distinct()

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias(name))

    counts = {
        "member_months": months.select("patient_id", "year_month").distinct(),
        "inpatient_stays": stays,
        "emergency_days": emergency_days,
        "readmissions_30": readmissions.where("index_admission_flag = 1 AND readmit_30_flag = 1"),
        "chronic_conditions": chronic.select("patient_id", "condition").distinct(),
    }
    parts = [
        patients.select("patient_id", "gender", "birth_date"),
        mc.groupBy("patient_id").agg(F.sum("paid_amount").alias("medical_paid")),
        rx.groupBy("patient_id").agg(F.sum("paid_amount").alias("pharmacy_paid")),
        scores.select("patient_id", "payment_risk_score"),
        *[count(rows, name) for name, rows in counts.items()],
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("patient_id IS NOT NULL")
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ["medical_paid", "pharmacy_paid", *counts]}
    return stacked.groupBy("patient_id").agg(
        F.max("gender").alias("gender"),
        F.max("birth_date").alias("birth_date"),
        total["member_months"].alias("member_months"),
        total["medical_paid"].cast(MONEY_SUM).alias("medical_paid"),
        total["pharmacy_paid"].cast(MONEY_SUM).alias("pharmacy_paid"),
        *[total[name].alias(name) for name in list(counts)[1:]],
        F.max("payment_risk_score").alias("payment_risk_score"),
    )
