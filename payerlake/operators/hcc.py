"""CMS-HCC risk adjustment: demographic segments, payable condition categories,
interaction terms and the resulting raw, normalized and payment risk scores.

Coefficients are decimals rounded to three places; every lookup of factors
is a broadcast join, and the per-patient work is a handful of equi-joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.config import Config
from payerlake.functions.codes import bill_class
from payerlake.functions.ordered import sort_key
from payerlake.operators.member_months import member_months
from payerlake.sources.lookups import Lookups
from payerlake.sources.schemas import N_SLOTS

COEF = T.DecimalType(10, 3)
SCORE = T.DecimalType(28, 6)
SEGMENT = ["enrollment_status", "medicaid_status", "dual_status", "orec", "institutional_status"]
DEFAULT_FLAGS = ["enrollment_status_default", "medicaid_dual_status_default", "institutional_status_default"]

# Bill classes of institutional claims that are risk-adjustable on their own,
# and those that also need a listed HCPCS code.
INPATIENT_BILLS = ["11", "41"]
OUTPATIENT_BILLS = ["12", "13", "43", "71", "73", "76", "77", "85"]
# Dual-eligibility codes for full and partial Medicaid.
FULL_DUAL = ["02", "04", "08"]
PARTIAL_DUAL = ["01", "03", "05", "06"]
# Age groups open to the originally-disabled enrollment interaction.
AGED_GROUPS = ["65-69", "70-74", "75-79", "80-84", "85-89", "90-94", ">=95"]
MIN_COUNT_BUCKET = 4


def _stamp(df: DataFrame, cfg: Config) -> DataFrame:
    return (
        df.withColumn("model_version", F.lit(cfg.model_version))
        .withColumn("payment_year", F.lit(cfg.payment_year).cast("int"))
        .withColumn("date_calculated", F.lit(cfg.run_ts).cast("timestamp"))
    )


def _age_group(age: Column, status: Column) -> Column:
    bands = [(0, 34), (35, 44), (45, 54), (55, 59), (60, 64), (65, 69), (70, 74), (75, 79), (80, 84), (85, 89), (90, 94)]
    expr = F.when(age >= 95, F.lit(">=95"))
    for lo, hi in reversed(bands):
        label = f"{lo}-{hi}"
        if (lo, hi) == (65, 69):
            expr = F.when(
                age.between(lo, hi), F.when(status == "New", age.cast("string")).otherwise(F.lit(label))
            ).otherwise(expr)
        else:
            expr = F.when(age.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def hcc_members(elig: DataFrame, cfg: Config) -> DataFrame:
    """Risk-model segment, gender and age group per patient for the payment year.

    Demographics come from the latest span. Spans starting in the collection
    year decide enrollment: under 12 covered calendar months is New, else
    Continuing (an open span counts as Continuing); a patient with both gets
    both rows, and a patient with neither is New with a default flag.

    With the correction "continuing members", the covered months of the collection
    year decide instead, over all spans: all twelve are Continuing.
    """
    cy = cfg.collection_year
    demographics = ["birth_date", "gender", "dual_status_code", "medicare_status_code"]
    # Open spans end latest; spans that end together are told apart by start date, then demographics.
    latest = (
        elig.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.max(sort_key(*[F.col(c) for c in ["enrollment_end_date", "enrollment_start_date", *demographics]])).alias("_span"))
        .select("patient_id", *[F.col(f"_span.v{i}").alias(c) for i, c in enumerate(demographics, 2)])
    )
    s, e = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    months = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s)) + 1
    statuses = (
        elig.filter(F.year(s) == cy)
        .select("patient_id", F.when(months < 12, F.lit("New")).otherwise(F.lit("Continuing")).alias("_status"))
        .distinct()
    )
    if "continuing members" in cfg.corrections:
        covered = member_months(elig, (cy, cy)).groupBy("patient_id").agg(F.count_distinct("year_month").alias("_n"))
        statuses = covered.select("patient_id", F.when(F.col("_n") < 12, "New").otherwise("Continuing").alias("_status"))
    m = latest.join(statuses, "patient_id", "left")
    status = F.coalesce(F.col("_status"), F.lit("New"))
    age = F.floor(F.datediff(F.lit(date(cfg.payment_year, 2, 1)), F.col("birth_date")) / F.lit(365.25))
    dual = F.col("dual_status_code")
    medicare = F.col("medicare_status_code")
    out = m.select(
        "patient_id",
        status.alias("enrollment_status"),
        F.when(F.col("gender") == "female", "Female").when(F.col("gender") == "male", "Male").alias("gender"),
        _age_group(age, status).alias("age_group"),
        F.when(dual.isin(FULL_DUAL + PARTIAL_DUAL), "Yes").otherwise("No").alias("medicaid_status"),
        F.when(dual.isin(FULL_DUAL), "Full").when(dual.isin(PARTIAL_DUAL), "Partial").otherwise("Non").alias(
            "dual_status"
        ),
        F.when(medicare.isin("10", "11"), "Aged")
        .when(medicare.isin("20", "21"), "Disabled")
        .when(medicare == "31", "ESRD")
        .alias("orec"),
        F.lit("No").alias("institutional_status"),
        F.col("_status").isNull().alias("enrollment_status_default"),
        dual.isNull().alias("medicaid_dual_status_default"),
        F.lit(True).alias("institutional_status_default"),
    )
    return _stamp(out, cfg)


def hcc_eligible_conditions(mc: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Distinct (patient, ICD-10-CM code) from risk-adjustable claims ending in the collection year."""
    services = lk.small(
        "value_set",
        lk.value_set.filter((F.col("set_name") == "hcc_service") & (F.col("payment_year") == cfg.payment_year))
        .select(F.col("code").alias("hcpcs_code"), F.lit(1).alias("_listed"))
        .distinct(),
    )
    lines = (
        mc.filter(F.col("claim_end_date").between(date(cfg.collection_year, 1, 1), date(cfg.collection_year, 12, 31)))
        .select("claim_id", "patient_id", "claim_type", "bill_type_code", "hcpcs_code")
        .join(services, "hcpcs_code", "left")
    )
    listed = F.col("_listed").isNotNull()
    ct = F.col("claim_type")
    ok = ((ct == "professional") & listed) | (
        (ct == "institutional")
        & (bill_class().isin(INPATIENT_BILLS) | (bill_class().isin(OUTPATIENT_BILLS) & listed))
    )
    claims = lines.filter(ok).select("claim_id", "patient_id").distinct()
    slots = [f"diagnosis_code_{k}" for k in range(1, N_SLOTS + 1)]
    out = (
        mc.filter(F.col("diagnosis_code_type") == "icd-10-cm")
        .join(claims, ["claim_id", "patient_id"], "left_semi")
        .select("patient_id", F.explode(F.array(*slots)).alias("condition_code"))
        .filter(F.col("condition_code").isNotNull())
        .distinct()
    )
    return _stamp(out, cfg)


def hcc_mapping(eligible: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Each eligible diagnosis with its payment-year HCC (possibly two)."""
    hmap = lk.small(
        "value_set",
        lk.value_set.filter(
            (F.col("set_name") == "hcc_map") & (F.col("payment_year") == cfg.payment_year) & (F.col("extra") == "Yes")
        )
        .select(F.col("code").alias("condition_code"), F.col("category").alias("hcc_code"))
        .distinct(),
    )
    out = eligible.select("patient_id", "condition_code").join(hmap, "condition_code", "inner").distinct()
    return _stamp(out.select("patient_id", "condition_code", "hcc_code"), cfg)


def hcc_hierarchy(mapping: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Payable HCCs: each outranked HCC is replaced by the smallest (as text) HCC outranking it.

    With the chain 9 > 10 > 11 the set {9, 10, 11} becomes {9, 10}: 11 is
    replaced by the text-smallest of 9 and 10, which is 10. With the correction
    "hierarchy", every HCC that another one of the patient outranks is left out.
    """
    have = mapping.select("patient_id", "hcc_code").distinct()
    ranks = lk.small(
        "value_set",
        lk.value_set.filter(F.col("set_name") == "hcc_hierarchy")
        .select(F.col("code").alias("_over"), F.col("category").alias("hcc_code"))
        .distinct(),
    )
    held = have.select("patient_id", F.col("hcc_code").alias("_over"))
    outranked = (
        have.join(ranks, "hcc_code", "inner")
        .join(held, ["patient_id", "_over"], "left_semi")
        .groupBy("patient_id", "hcc_code")
        .agg(F.min("_over").alias("_top"))
    )
    if "hierarchy" in cfg.corrections:
        return _stamp(have.join(outranked, ["patient_id", "hcc_code"], "left_anti"), cfg)
    out = (
        have.join(outranked, ["patient_id", "hcc_code"], "left")
        .select("patient_id", F.coalesce(F.col("_top"), F.col("hcc_code")).alias("hcc_code"))
        .distinct()
    )
    return _stamp(out, cfg)


def hcc_demographic_factors(members: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Demographic coefficient per member row (ESRD or unknown OREC members may get several)."""
    f = lk.factors("demographic", cfg.model_version).filter(F.col("plan_segment").isNull())
    f = f.select(
        *[F.col(c).alias(f"f_{c}") for c in ["enrollment_status", "gender", "age_group", "medicaid_status", "dual_status", "orec", "institutional_status"]],
        F.col("coefficient").alias("f_coefficient"),
    )
    m = members
    common = (
        (m["enrollment_status"] == f["f_enrollment_status"])
        & (m["gender"] == f["f_gender"])
        & (m["age_group"] == f["f_age_group"])
        & (m["medicaid_status"] == f["f_medicaid_status"])
    )
    esrd_like = m["orec"].isNull() | (m["orec"] == "ESRD")
    regular = (
        ~esrd_like
        & (m["orec"] == f["f_orec"])
        & (
            (m["enrollment_status"] == "New")
            | (
                (m["dual_status"] == f["f_dual_status"])
                & (m["institutional_status"] == f["f_institutional_status"])
            )
        )
    )
    esrd = (
        esrd_like
        & (f["f_orec"] == "Aged")
        & (f["f_dual_status"].isNull() | f["f_dual_status"].isin("Non", "Partial"))
    )
    joined = m.join(f, common & (regular | esrd), "inner")
    return joined.select(
        "patient_id",
        *[c for c in ["enrollment_status", "gender", "age_group", "medicaid_status", "dual_status", "orec", "institutional_status"]],
        *DEFAULT_FLAGS,
        F.round(F.col("f_coefficient"), 3).cast(COEF).alias("coefficient"),
        "model_version",
        "payment_year",
        "date_calculated",
    )


def _segments(demographic: DataFrame) -> DataFrame:
    return demographic.select("patient_id", *SEGMENT).distinct()


def hcc_disease_factors(hierarchy: DataFrame, demographic: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    f = lk.factors("disease", cfg.model_version).select(
        *SEGMENT, "hcc_code", F.col("description").alias("hcc_description"), "coefficient"
    )
    out = (
        hierarchy.select("patient_id", "hcc_code")
        .join(_segments(demographic), "patient_id", "inner")
        .join(f, [*SEGMENT, "hcc_code"], "inner")
        .select("patient_id", "hcc_code", "hcc_description", F.round("coefficient", 3).cast(COEF).alias("coefficient"))
        .distinct()
    )
    return _stamp(out, cfg)


def _factor_rows(df: DataFrame, cfg: Config) -> DataFrame:
    return _stamp(
        df.select("patient_id", "description", F.round("coefficient", 3).cast(COEF).alias("coefficient")), cfg
    )


def hcc_enrollment_interactions(demographic: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    f = lk.factors("enrollment_interaction", cfg.model_version).select(
        *[F.col(c).alias(f"f_{c}") for c in ["gender", *SEGMENT]], "description", "coefficient"
    )
    d = demographic.select("patient_id", "gender", "age_group", *SEGMENT)
    disabled = d.filter(
        (F.col("institutional_status") == "No") & (F.col("orec") == "Disabled") & F.col("age_group").isin(AGED_GROUPS)
    )
    originally_disabled = disabled.join(
        f,
        (disabled["gender"] == f["f_gender"])
        & (disabled["enrollment_status"] == f["f_enrollment_status"])
        & (disabled["medicaid_status"] == f["f_medicaid_status"])
        & (disabled["dual_status"] == f["f_dual_status"])
        & (disabled["institutional_status"] == f["f_institutional_status"]),
        "inner",
    )
    institutional = d.filter((F.col("institutional_status") == "Yes") & (F.col("medicaid_status") == "Yes"))
    medicaid_institutional = institutional.join(
        f,
        (institutional["enrollment_status"] == f["f_enrollment_status"])
        & (institutional["institutional_status"] == f["f_institutional_status"]),
        "inner",
    )
    return _factor_rows(originally_disabled.unionByName(medicaid_institutional), cfg)


def hcc_disabled_interactions(hierarchy: DataFrame, demographic: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    f = lk.factors("disabled_interaction", cfg.model_version).select(
        "enrollment_status", "institutional_status", "hcc_code", "description", "coefficient"
    )
    rows = (
        hierarchy.select("patient_id", "hcc_code")
        .join(_segments(demographic), "patient_id", "inner")
        .join(f, ["enrollment_status", "institutional_status", "hcc_code"], "inner")
    )
    return _factor_rows(rows, cfg)


def hcc_disease_interactions(hierarchy: DataFrame, demographic: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    f = lk.factors("disease_interaction", cfg.model_version).select(
        *SEGMENT, "hcc_code", "hcc_code_2", "description", "coefficient"
    )
    held = hierarchy.select("patient_id", F.col("hcc_code").alias("hcc_code_2"))
    rows = (
        hierarchy.select("patient_id", "hcc_code")
        .join(_segments(demographic), "patient_id", "inner")
        .join(f, [*SEGMENT, "hcc_code"], "inner")
        .join(held, ["patient_id", "hcc_code_2"], "left_semi")
    )
    out = rows.select(
        "patient_id",
        F.col("hcc_code").alias("hcc_code_1"),
        "hcc_code_2",
        "description",
        F.round("coefficient", 3).cast(COEF).alias("coefficient"),
    )
    return _stamp(out, cfg)


def hcc_count_factors(hierarchy: DataFrame, demographic: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Coefficient for the number of payable HCCs.

    Buckets are '4'..'9' and '>=10'; by definition the
    top bucket starts above ten, so exactly ten HCCs get no count factor, unless the
    correction "category count" is on.
    """
    n = hierarchy.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    top = 10 if "category count" in cfg.corrections else 11
    bucket = F.when(F.col("_n") >= top, F.lit(">=10")).when(
        F.col("_n").between(MIN_COUNT_BUCKET, 9), F.col("_n").cast("string")
    )
    n = n.select("patient_id", bucket.alias("payment_hcc_count")).filter(F.col("payment_hcc_count").isNotNull())
    f = lk.factors("count", cfg.model_version).select(*SEGMENT, "payment_hcc_count", "description", "coefficient")
    rows = n.join(_segments(demographic), "patient_id", "inner").join(f, [*SEGMENT, "payment_hcc_count"], "inner")
    return _factor_rows(rows, cfg)


def patient_risk_factors(
    demographic: DataFrame,
    disease: DataFrame,
    enrollment: DataFrame,
    disabled: DataFrame,
    interactions: DataFrame,
    counts: DataFrame,
    cfg: Config,
) -> DataFrame:
    """All risk factors per patient with a readable description and default flags."""
    flags = demographic.groupBy("patient_id").agg(*[F.max(c).alias(c) for c in DEFAULT_FLAGS])
    sep = F.lit(" / ")
    demo_text = F.concat(
        F.col("enrollment_status"), sep,
        F.col("gender"), sep,
        F.col("age_group"), sep,
        F.when(F.col("medicaid_status") == "Yes", "Medicaid").otherwise("Non-Medicaid"), sep,
        F.col("dual_status"), sep,
        F.col("orec"), sep,
        F.when(F.col("institutional_status") == "Yes", "Institutional").otherwise("Non-Institutional"),
    )
    parts = [
        demographic.select("patient_id", demo_text.alias("risk_factor_description"), "coefficient"),
        disease.select(
            "patient_id",
            F.concat(F.col("hcc_description"), F.lit(" (HCC "), F.col("hcc_code"), F.lit(")")).alias(
                "risk_factor_description"
            ),
            "coefficient",
        ),
    ]
    for df in (enrollment, disabled, interactions, counts):
        parts.append(df.select("patient_id", F.col("description").alias("risk_factor_description"), "coefficient"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    out = rows.join(flags, "patient_id", "left").select(
        "patient_id", *DEFAULT_FLAGS, "risk_factor_description", "coefficient"
    )
    return _stamp(out, cfg)


def patient_risk_scores(factors: DataFrame, lk: Lookups, cfg: Config) -> DataFrame:
    """Raw, normalized and payment risk score per patient, rounded to 3 places at each step."""
    rates = lk.hcc_factors.filter(
        (F.col("model_version") == cfg.model_version) & (F.col("payment_year") == cfg.payment_year)
    )
    rate = rates.agg(
        F.max(F.when(F.col("factor_type") == "normalization", F.col("coefficient"))).alias("_norm"),
        F.max(F.when(F.col("factor_type") == "coding_adjustment", F.col("coefficient"))).alias("_adj"),
    )
    raw = factors.groupBy("patient_id").agg(F.round(F.sum("coefficient"), 3).alias("_raw"))
    scored = raw.crossJoin(F.broadcast(rate))
    normalized = F.round(F.col("_raw") / F.col("_norm"), 3)
    payment = F.round(normalized * (F.lit(1) - F.col("_adj")), 3)
    out = scored.select(
        "patient_id",
        F.col("_raw").cast(SCORE).alias("raw_risk_score"),
        normalized.cast(SCORE).alias("normalized_risk_score"),
        payment.cast(SCORE).alias("payment_risk_score"),
    )
    return _stamp(out, cfg)
