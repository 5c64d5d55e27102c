"""Spend per member per month (PMPM) by service category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.functions.codes import snake, year_month
from payerlake.operators.service_categories import LEVEL_1_LABELS, LEVEL_2_LABELS

MONEY = T.DecimalType(28, 2)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


# Level-1 categories that make up medical spend (pharmacy is added for the total).
MEDICAL_LEVEL_1 = ["Inpatient", "Outpatient", "Office Visit", "Ancillary", "Other"]


def patient_spend(mc: DataFrame, rx: DataFrame, grouper: DataFrame) -> DataFrame:
    """Paid and allowed per (patient, month, level 1, level 2).

    Medical lines join the grouper on claim and line, so a line with two
    labels counts under both; the month is the claim start, else the claim
    end. Pharmacy lines use the dispensing month under level 1 'Pharmacy'.
    """
    labels = grouper.select("claim_id", "claim_line_number", "service_category_1", "service_category_2")
    med = mc.select(
        "claim_id",
        "claim_line_number",
        "patient_id",
        year_month(F.coalesce("claim_start_date", "claim_end_date")).alias("year_month"),
        "paid_amount",
        "allowed_amount",
    ).join(labels, ["claim_id", "claim_line_number"], "inner")
    pharm = rx.select(
        F.lit(None).cast("string").alias("claim_id"),
        F.lit(None).cast("int").alias("claim_line_number"),
        "patient_id",
        year_month(F.col("dispensing_date")).alias("year_month"),
        "paid_amount",
        "allowed_amount",
        F.lit("Pharmacy").alias("service_category_1"),
        F.lit(None).cast("string").alias("service_category_2"),
    )
    return (
        med.unionByName(pharm)
        .groupBy("patient_id", "year_month", "service_category_1", "service_category_2")
        .agg(
            F.sum("paid_amount").cast(MONEY).alias("total_paid"),
            F.sum("allowed_amount").cast(MONEY).alias("total_allowed"),
        )
    )


def _sum_where(cond: Column, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), _zero()).cast(MONEY)


def _level_1_aggs(suffixes=("paid", "allowed")) -> list[Column]:
    amount = {"paid": "total_paid", "allowed": "total_allowed"}
    return [
        _sum_where(F.col("service_category_1") == label, amount[s]).alias(f"{snake(label)}_{s}")
        for s in suffixes
        for label in LEVEL_1_LABELS
    ]


def _level_2_aggs(suffixes=("paid", "allowed"), office_visit_suffix: str = "") -> list[Column]:
    amount = {"paid": "total_paid", "allowed": "total_allowed"}
    out = []
    for s in suffixes:
        for label in LEVEL_2_LABELS:
            name = f"{snake(label)}_{s}"
            if label == "Office Visit":
                name += office_visit_suffix
            out.append(_sum_where(F.col("service_category_2") == label, amount[s]).alias(name))
    return out


def spend_pivot_level_1(spend: DataFrame) -> DataFrame:
    """Per (patient, month), one paid and one allowed column per level-1 category."""
    return spend.groupBy("patient_id", "year_month").agg(*_level_1_aggs())


def spend_pivot_level_2(spend: DataFrame) -> DataFrame:
    """Per (patient, month), one paid and one allowed column per level-2 category."""
    return spend.groupBy("patient_id", "year_month").agg(*_level_2_aggs())


PREP_COLUMNS = (
    ["total_paid", "medical_paid"]
    + [f"{snake(c)}_paid" for c in LEVEL_1_LABELS]
    + [f"{snake(c)}_paid" + ("_2" if c == "Office Visit" else "") for c in LEVEL_2_LABELS]
    + ["total_allowed", "medical_allowed"]
    + [f"{snake(c)}_allowed" for c in LEVEL_1_LABELS]
    + [f"{snake(c)}_allowed" + ("_2" if c == "Office Visit" else "") for c in LEVEL_2_LABELS]
)


def pmpm_prep(months: DataFrame, spend: DataFrame, one_payer: bool = False) -> DataFrame:
    """Each member month with its 50 zero-filled spend amounts.

    Both pivots come from one aggregation of ``spend`` and one join to the
    member months. A patient with two payers in a month keeps two rows, each
    with the full spend, unless ``one_payer`` is set; spend outside enrollment is dropped.
    """
    amounts = spend.groupBy("patient_id", "year_month").agg(
        *_level_1_aggs(), *_level_2_aggs(office_visit_suffix="_2")
    )
    base = months.select("patient_id", "year_month")
    if one_payer:
        base = base.distinct()
    joined = base.join(amounts, ["patient_id", "year_month"], "left")
    cols = [F.col("patient_id"), F.col("year_month"), F.lit(1).alias("member_months")]
    filled = {c: F.coalesce(F.col(c), _zero()) for c in PREP_COLUMNS if c not in ("total_paid", "medical_paid", "total_allowed", "medical_allowed")}
    for s in ("paid", "allowed"):
        medical = sum((filled[f"{snake(c)}_{s}"] for c in MEDICAL_LEVEL_1[1:]), filled[f"{snake(MEDICAL_LEVEL_1[0])}_{s}"])
        filled[f"medical_{s}"] = medical.cast(MONEY)
        filled[f"total_{s}"] = (medical + filled[f"pharmacy_{s}"]).cast(MONEY)
    cols += [filled[c].cast(MONEY).alias(c) for c in PREP_COLUMNS]
    return joined.select(*cols)


def pmpm(prep: DataFrame) -> DataFrame:
    """Per month: member months and each measure's sum divided by member months.

    The measures are averages reported as doubles, so amounts are summed as
    doubles: a vectorised sum instead of a 38-digit decimal one.
    """
    n = F.count(F.lit(1))
    aggs = [n.alias("member_months")]
    aggs += [(F.sum(F.col(c).cast("double")) / n).alias(c) for c in PREP_COLUMNS]
    return prep.groupBy("year_month").agg(*aggs)


def _pivot_sql(label_col: str, labels: list[str], suffix_office_visit: str = "") -> str:
    parts = []
    for kind, amount in (("paid", "total_paid"), ("allowed", "total_allowed")):
        for label in labels:
            name = f"{snake(label)}_{kind}" + (suffix_office_visit if label == "Office Visit" else "")
            parts.append(f"coalesce(sum(CASE WHEN {label_col} = '{label}' THEN {amount} END), 0) AS {name}")
    return ",\n           ".join(parts)


def _reference_sql() -> dict[str, str]:
    from payerlake.operators.member_months import MEMBER_MONTHS_CTES
    from payerlake.operators.service_categories import GROUPER_CTES

    spend = f"""{GROUPER_CTES},
spend_lines AS (
    SELECT m.patient_id, strftime(coalesce(m.claim_start_date, m.claim_end_date), '%Y%m') AS year_month,
           g.service_category_1, g.service_category_2, m.paid_amount, m.allowed_amount
    FROM medical_claim m JOIN grouper g ON m.claim_id = g.claim_id AND m.claim_line_number = g.claim_line_number
    UNION ALL
    SELECT patient_id, strftime(dispensing_date, '%Y%m'), 'Pharmacy', NULL, paid_amount, allowed_amount
    FROM pharmacy_claim
),
spend AS (
    SELECT patient_id, year_month, service_category_1, service_category_2,
           sum(paid_amount) AS total_paid, sum(allowed_amount) AS total_allowed
    FROM spend_lines GROUP BY ALL
)"""
    level_1 = f"SELECT patient_id, year_month, {_pivot_sql('service_category_1', LEVEL_1_LABELS)} FROM spend GROUP BY ALL"
    level_2 = f"SELECT patient_id, year_month, {_pivot_sql('service_category_2', LEVEL_2_LABELS)} FROM spend GROUP BY ALL"
    l1_cols = [f"{snake(c)}_{k}" for k in ("paid", "allowed") for c in LEVEL_1_LABELS]
    l2_cols = [f"{snake(c)}_{k}" + ("_2" if c == "Office Visit" else "") for k in ("paid", "allowed") for c in LEVEL_2_LABELS]
    filled = ",\n           ".join(f"coalesce(a.{c}, 0) AS {c}" for c in l1_cols + l2_cols)
    medical = {k: " + ".join(f"coalesce(a.{snake(c)}_{k}, 0)" for c in MEDICAL_LEVEL_1) for k in ("paid", "allowed")}
    prep = f"""{spend}, {MEMBER_MONTHS_CTES},
l1 AS ({level_1}),
l2 AS (SELECT patient_id, year_month, {_pivot_sql('service_category_2', LEVEL_2_LABELS, '_2')} FROM spend GROUP BY ALL),
amounts AS (SELECT * FROM l1 FULL JOIN l2 USING (patient_id, year_month)),
prep AS (
    SELECT mm.patient_id, mm.year_month, 1 AS member_months,
           {medical['paid']} + coalesce(a.pharmacy_paid, 0) AS total_paid,
           {medical['paid']} AS medical_paid,
           {medical['allowed']} + coalesce(a.pharmacy_allowed, 0) AS total_allowed,
           {medical['allowed']} AS medical_allowed,
           {filled}
    FROM member_months mm LEFT JOIN amounts a ON mm.patient_id = a.patient_id AND mm.year_month = a.year_month
)"""
    measures = ",\n       ".join(f"sum({c})::DOUBLE / count(*) AS {c}" for c in PREP_COLUMNS)
    return {
        "patient_spend": f"WITH {spend} SELECT * FROM spend",
        "spend_pivot_level_1": f"WITH {spend} {level_1}",
        "spend_pivot_level_2": f"WITH {spend} {level_2}",
        "pmpm_prep": f"WITH {prep} SELECT * FROM prep",
        "pmpm": f"WITH {prep} SELECT year_month, count(*) AS member_months, {measures} FROM prep GROUP BY year_month",
    }


# Reference SQL (DuckDB) of the spend tables, as separate named queries.
_REFERENCE = _reference_sql()
PATIENT_SPEND_SQL = _REFERENCE["patient_spend"]
SPEND_PIVOT_LEVEL_1_SQL = _REFERENCE["spend_pivot_level_1"]
SPEND_PIVOT_LEVEL_2_SQL = _REFERENCE["spend_pivot_level_2"]
PMPM_PREP_SQL = _REFERENCE["pmpm_prep"]
PMPM_SQL = _REFERENCE["pmpm"]
