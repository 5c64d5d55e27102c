"""Member months: one row per patient, payer and calendar month of coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_months(elig: DataFrame, calendar_years: tuple[int, int] = (2013, 2023)) -> DataFrame:
    """Expand enrollment spans into covered calendar months.

    A month is covered when it starts on or before the span's end and ends on
    or after the span's start, so a reversed span inside one month still
    yields that month. Spans with a NULL date yield nothing; months outside the
    calendar are dropped. Months come from ``sequence`` over the span (clamped
    to the calendar), never from a join against a calendar table.
    """
    first_year, last_year = calendar_years
    cal_start = F.lit(date(first_year, 1, 1))
    cal_last = F.lit(date(last_year, 12, 1))
    s = F.col("enrollment_start_date")
    e = F.col("enrollment_end_date")
    lo = F.greatest(F.trunc(s, "month"), cal_start)
    hi = F.least(F.trunc(e, "month"), cal_last)
    spans = elig.filter(F.col("patient_id").isNotNull() & s.isNotNull() & e.isNotNull()).select(
        "patient_id", "payer", lo.alias("_lo"), hi.alias("_hi")
    )
    months = spans.filter(F.col("_lo") <= F.col("_hi")).select(
        "patient_id",
        "payer",
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 month"))).alias("month_start"),
    )
    return (
        months.distinct()
        .select(
            "patient_id",
            "payer",
            F.date_format("month_start", "yyyyMM").alias("year_month"),
            F.date_format("month_start", "yyyy").alias("year"),
            F.date_format("month_start", "MM").alias("month"),
            "month_start",
            F.last_day("month_start").alias("month_end"),
        )
    )


# Reference SQL (DuckDB): spans joined to a calendar table of the default years.
MEMBER_MONTHS_CTES = """
calendar AS (
    SELECT month_start::DATE AS month_start, last_day(month_start::DATE) AS month_end
    FROM (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS month_start)
),
member_months AS (
    SELECT DISTINCT e.patient_id, e.payer,
           strftime(c.month_start, '%Y%m') AS year_month,
           strftime(c.month_start, '%Y') AS year,
           strftime(c.month_start, '%m') AS month,
           c.month_start, c.month_end
    FROM eligibility e
    JOIN calendar c ON c.month_start <= e.enrollment_end_date AND c.month_end >= e.enrollment_start_date
    WHERE e.patient_id IS NOT NULL
)"""
MEMBER_MONTHS_SQL = f"WITH {MEMBER_MONTHS_CTES} SELECT * FROM member_months"
MEMBER_MONTHS_COUNT_SQL = (
    f"WITH {MEMBER_MONTHS_CTES} SELECT year_month, count(*) AS member_months FROM member_months GROUP BY year_month"
)
