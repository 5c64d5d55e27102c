"""Date profiling: which months the claim and enrollment dates fall in, how
often claim-level dates disagree across lines, and which ranges are reversed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import year_month

MEDICAL_DATES = ["claim_start_date", "claim_end_date", "admission_date", "discharge_date", "paid_date"]
PHARMACY_DATES = ["dispensing_date", "paid_date"]


def _month_presence(claims: DataFrame, dates: list[str]) -> DataFrame:
    """Per month, 1 for each date type that some claim's earliest value falls in.

    Each claim's earliest value of each date is unpivoted to (type, month);
    the month of a NULL date is NULL and forms its own row.
    """
    firsts = claims.groupBy("claim_id").agg(*[year_month(F.min(d)).alias(d) for d in dates])
    stack = ", ".join(f"'{d}', `{d}`" for d in dates)
    long = firsts.selectExpr(f"stack({len(dates)}, {stack}) as (_type, year_month)")
    return long.groupBy("year_month").agg(
        *[F.max(F.when(F.col("_type") == d, 1).otherwise(0)).cast("long").alias(d) for d in dates]
    )


def medical_claim_dates(mc: DataFrame) -> DataFrame:
    return _month_presence(mc, MEDICAL_DATES).select("year_month", *MEDICAL_DATES)


def pharmacy_claim_dates(rx: DataFrame) -> DataFrame:
    return _month_presence(rx, PHARMACY_DATES).select("year_month", *PHARMACY_DATES)


def member_months_count(months: DataFrame) -> DataFrame:
    return months.groupBy("year_month").agg(F.count(F.lit(1)).alias("member_months"))


def _several(c: str) -> Column:
    """Per claim: 1 when the column has more than one distinct non-NULL value."""
    return F.when(F.min(c) != F.max(c), 1).otherwise(0)


def duplicate_dates(mc: DataFrame, rx: DataFrame) -> DataFrame:
    """One row: claims with more than one value of each claim-level date.

    ``rx_paid_date`` is defined on medical claims' paid date, so it
    equals ``med_paid_date``.
    """
    med = mc.groupBy("claim_id").agg(
        *[_several(c).alias(c) for c in ["claim_start_date", "claim_end_date", "admission_date", "discharge_date"]],
        _several("paid_date").alias("med_paid_date"),
    )
    med_totals = med.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
            for c in ["claim_start_date", "claim_end_date", "admission_date", "discharge_date", "med_paid_date"]
        ]
    )
    pharm = rx.groupBy("claim_id").agg(_several("dispensing_date").alias("dispensing_date"))
    pharm_totals = pharm.agg(F.coalesce(F.sum("dispensing_date"), F.lit(0)).cast("long").alias("dispensing_date"))
    return med_totals.crossJoin(pharm_totals).select(
        "claim_start_date",
        "claim_end_date",
        "admission_date",
        "discharge_date",
        "med_paid_date",
        "dispensing_date",
        F.col("med_paid_date").alias("rx_paid_date"),
    )


def date_summary(med: DataFrame, pharm: DataFrame, months: DataFrame, dups: DataFrame) -> DataFrame:
    """Medical, pharmacy and member-month activity per month, plus a 'Duplicate' row.

    Pharmacy and member months are each joined on the medical month, so a
    month without medical claims can appear as separate rows.
    """
    a = med.alias("a")
    b = pharm.alias("b")
    c = months.alias("c")
    joined = a.join(b, F.col("a.year_month") == F.col("b.year_month"), "full").join(
        c, F.col("a.year_month") == F.col("c.year_month"), "full"
    )
    monthly = joined.select(
        F.coalesce(F.col("a.year_month"), F.col("b.year_month"), F.col("c.year_month")).alias("year_month"),
        F.col("c.member_months").cast("long").alias("member_months"),
        F.col("a.claim_start_date").alias("claim_start_date"),
        F.col("a.claim_end_date").alias("claim_end_date"),
        F.col("a.admission_date").alias("admission_date"),
        F.col("a.discharge_date").alias("discharge_date"),
        F.col("a.paid_date").alias("medical_paid_date"),
        F.col("b.dispensing_date").alias("dispensing_date"),
        F.col("b.paid_date").alias("rx_paid_date"),
    )
    dup = dups.select(
        F.lit("Duplicate").alias("year_month"),
        F.lit(None).cast("long").alias("member_months"),
        "claim_start_date",
        "claim_end_date",
        "admission_date",
        "discharge_date",
        F.col("med_paid_date").alias("medical_paid_date"),
        "dispensing_date",
        "rx_paid_date",
    )
    return monthly.unionByName(dup).orderBy("year_month")


def date_issues(mc: DataFrame, elig: DataFrame) -> DataFrame:
    """Three counts of reversed date ranges."""
    claims = mc.agg(
        F.count_distinct(F.when(F.col("claim_start_date") > F.col("claim_end_date"), F.col("claim_id"))).alias("c1"),
        F.count_distinct(F.when(F.col("admission_date") > F.col("discharge_date"), F.col("claim_id"))).alias("c2"),
    )
    spans = elig.agg(
        F.count(F.when(F.col("enrollment_start_date") > F.col("enrollment_end_date"), F.lit(1))).alias("c3")
    )
    return claims.crossJoin(spans).selectExpr(
        "stack(3, 'claim_start_date > claim_end_date', cast(c1 as bigint), "
        "'admission_date > discharge_date', cast(c2 as bigint), "
        "'enrollment_start_date > enrollment_end_date', cast(c3 as bigint)) as (test_description, claim_count)"
    )


def claims_without_enrollment(mc: DataFrame, rx: DataFrame, elig: DataFrame) -> DataFrame:
    """Distinct medical and pharmacy claims whose patient never appears in eligibility."""
    enrolled = elig.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()

    def count(df: DataFrame, label: str) -> DataFrame:
        return (
            df.select("claim_id", "patient_id")
            .join(enrolled, "patient_id", "left_anti")
            .agg(F.count_distinct("claim_id").alias("claim_count"))
            .select(F.lit(label).alias("test_description"), F.col("claim_count").cast("long"))
        )

    return count(mc, "medical claims without enrollment").unionByName(count(rx, "rx claims without enrollment"))


def _reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB) of the date-profiling tables."""
    from payerlake.operators.member_months import MEMBER_MONTHS_CTES

    def presence(table: str, dates: list[str], prefix: str) -> str:
        firsts = ", ".join(f"strftime(min({d}), '%Y%m') AS {d}" for d in dates)
        long = " UNION ALL ".join(f"SELECT '{d}' AS t, {d} AS ym FROM {prefix}_firsts" for d in dates)
        cols = ", ".join(f"max(CASE WHEN t = '{d}' THEN 1 ELSE 0 END)::BIGINT AS {d}" for d in dates)
        return (
            f"{prefix}_firsts AS (SELECT claim_id, {firsts} FROM {table} GROUP BY claim_id), "
            f"{prefix}_long AS ({long}), "
            f"{prefix}_dates AS (SELECT ym AS year_month, {cols} FROM {prefix}_long GROUP BY ym)"
        )

    med = presence("medical_claim", MEDICAL_DATES, "med")
    rx = presence("pharmacy_claim", PHARMACY_DATES, "rx")
    dup_cols = ["claim_start_date", "claim_end_date", "admission_date", "discharge_date"]
    dups = f"""
med_dup AS (
    SELECT claim_id, {", ".join(f"count(DISTINCT {c}) > 1 AS {c}" for c in dup_cols)},
           count(DISTINCT paid_date) > 1 AS med_paid_date
    FROM medical_claim GROUP BY claim_id
),
rx_dup AS (SELECT claim_id, count(DISTINCT dispensing_date) > 1 AS dispensing_date FROM pharmacy_claim GROUP BY claim_id),
duplicate_dates AS (
    SELECT {", ".join(f"count(*) FILTER (WHERE {c})::BIGINT AS {c}" for c in dup_cols)},
           count(*) FILTER (WHERE med_paid_date)::BIGINT AS med_paid_date,
           (SELECT count(*) FILTER (WHERE dispensing_date) FROM rx_dup)::BIGINT AS dispensing_date,
           count(*) FILTER (WHERE med_paid_date)::BIGINT AS rx_paid_date
    FROM med_dup
)"""
    summary = f"""WITH {med}, {rx}, {MEMBER_MONTHS_CTES}, {dups},
mm_count AS (SELECT year_month, count(*) AS member_months FROM member_months GROUP BY year_month)
SELECT coalesce(a.year_month, b.year_month, c.year_month) AS year_month, c.member_months::BIGINT AS member_months,
       a.claim_start_date, a.claim_end_date, a.admission_date, a.discharge_date, a.paid_date AS medical_paid_date,
       b.dispensing_date, b.paid_date AS rx_paid_date
FROM med_dates a FULL JOIN rx_dates b ON a.year_month = b.year_month FULL JOIN mm_count c ON a.year_month = c.year_month
UNION ALL
SELECT 'Duplicate', NULL, claim_start_date, claim_end_date, admission_date, discharge_date, med_paid_date,
       dispensing_date, rx_paid_date
FROM duplicate_dates"""
    return {
        "medical_claim_dates": f"WITH {med} SELECT * FROM med_dates",
        "pharmacy_claim_dates": f"WITH {rx} SELECT * FROM rx_dates",
        "duplicate_dates": f"WITH {dups} SELECT * FROM duplicate_dates",
        "date_summary": summary,
        "date_issues": """
SELECT 'claim_start_date > claim_end_date' AS test_description,
       count(DISTINCT CASE WHEN claim_start_date > claim_end_date THEN claim_id END)::BIGINT AS claim_count
FROM medical_claim
UNION ALL
SELECT 'admission_date > discharge_date',
       count(DISTINCT CASE WHEN admission_date > discharge_date THEN claim_id END)::BIGINT FROM medical_claim
UNION ALL
SELECT 'enrollment_start_date > enrollment_end_date',
       count(*) FILTER (WHERE enrollment_start_date > enrollment_end_date)::BIGINT FROM eligibility""",
        "claims_without_enrollment": """
SELECT 'medical claims without enrollment' AS test_description, count(DISTINCT claim_id)::BIGINT AS claim_count
FROM medical_claim m WHERE NOT EXISTS (SELECT 1 FROM eligibility e WHERE e.patient_id = m.patient_id)
UNION ALL
SELECT 'rx claims without enrollment', count(DISTINCT claim_id)::BIGINT
FROM pharmacy_claim p WHERE NOT EXISTS (SELECT 1 FROM eligibility e WHERE e.patient_id = p.patient_id)""",
    }


_REFERENCE = _reference_sql()
MEDICAL_CLAIM_DATES_SQL = _REFERENCE["medical_claim_dates"]
PHARMACY_CLAIM_DATES_SQL = _REFERENCE["pharmacy_claim_dates"]
DUPLICATE_DATES_SQL = _REFERENCE["duplicate_dates"]
DATE_SUMMARY_SQL = _REFERENCE["date_summary"]
DATE_ISSUES_SQL = _REFERENCE["date_issues"]
CLAIMS_WITHOUT_ENROLLMENT_SQL = _REFERENCE["claims_without_enrollment"]
