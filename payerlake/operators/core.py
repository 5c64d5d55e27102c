"""Core clinical tables: patients, enrollment, claims, conditions, procedures,
encounters and providers, in one common shape for every downstream mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.sources.schemas import ELIGIBILITY_FIELDS, N_SLOTS, PHARMACY_CLAIM_FIELDS

MONEY_SUM = T.DecimalType(28, 2)
OPEN_SPAN_END = date(2050, 1, 1)
CONDITION_TYPE = "discharge_diagnosis"

PATIENT_COLUMNS = [
    "gender",
    "race",
    "birth_date",
    "death_date",
    "death_flag",
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zip_code",
    "phone",
    "data_source",
]

MEDICAL_CLAIM_CORE_COLUMNS = [
    "claim_id",
    "claim_line_number",
    "claim_type",
    "patient_id",
    "member_id",
    "claim_start_date",
    "claim_end_date",
    "claim_line_start_date",
    "claim_line_end_date",
    "admission_date",
    "discharge_date",
    "admit_source_code",
    "admit_type_code",
    "discharge_disposition_code",
    "place_of_service_code",
    "bill_type_code",
    "ms_drg_code",
    "apr_drg_code",
    "revenue_center_code",
    "service_unit_quantity",
    "hcpcs_code",
    "hcpcs_modifier_1",
    "hcpcs_modifier_2",
    "hcpcs_modifier_3",
    "hcpcs_modifier_4",
    "hcpcs_modifier_5",
    "rendering_npi",
    "billing_npi",
    "facility_npi",
    "paid_date",
    "paid_amount",
    "allowed_amount",
    "charge_amount",
    "total_cost_amount",
]


def core_eligibility(elig: DataFrame) -> DataFrame:
    """Enrollment spans as given, typed, repeats included."""
    return elig.select(*[n for n, _ in ELIGIBILITY_FIELDS])


def core_pharmacy_claim(rx: DataFrame) -> DataFrame:
    """Pharmacy claim lines as given, typed, repeats included."""
    return rx.select(*[n for n, _ in PHARMACY_CLAIM_FIELDS])


def latest_span(elig: DataFrame, cols: list[str]) -> DataFrame:
    """Per patient, ``cols`` of the span with the latest end (an open span counts as ending in 2050).

    Ties are broken by the remaining columns. This is one aggregation of a
    struct maximum, so a patient with many spans costs no window sort.
    """
    end = F.coalesce(F.col("enrollment_end_date"), F.lit(OPEN_SPAN_END))
    best = F.max(F.struct(end.alias("_end"), *[F.col(c) for c in cols])).alias("_best")
    return elig.groupBy("patient_id").agg(best).select("patient_id", *[F.col(f"_best.{c}").alias(c) for c in cols])


def core_patient(elig: DataFrame) -> DataFrame:
    """One demographic row per patient from the patient's latest enrollment span."""
    return latest_span(elig, PATIENT_COLUMNS)


def core_medical_claim(mc: DataFrame, grouper: DataFrame) -> DataFrame:
    """Claim lines without diagnosis and procedure slots, plus encounter and service categories.

    A line gets one row per matching encounter-grouper row (so two labels or
    repeated lines multiply, as the grouper does).
    """
    eg = grouper.select(
        "claim_id", "claim_line_number", "patient_id",
        "encounter_type", "encounter_id", "service_category_1", "service_category_2",
    )
    return mc.select(*MEDICAL_CLAIM_CORE_COLUMNS, "data_source").join(
        eg, ["claim_id", "claim_line_number", "patient_id"], "left"
    ).select(
        *MEDICAL_CLAIM_CORE_COLUMNS,
        "encounter_type",
        "encounter_id",
        "service_category_1",
        "service_category_2",
        "data_source",
    )


def _encounter_ids(claim_data: DataFrame) -> DataFrame:
    return claim_data.select("claim_id", "patient_id", "encounter_id")


def claim_diagnoses(mc: DataFrame, claim_data: DataFrame) -> DataFrame:
    """Distinct diagnoses of claim lines with date, rank, present-on-admission code and encounter.

    The 25 diagnosis slots are unpivoted in a single scan with a generator. Empty slots go
    after it, since Spark compiles a filter on rows, but not one on the elements of an array.
    """
    slots = F.array(
        *[
            F.struct(
                F.col(f"diagnosis_code_{k}").alias("code"),
                F.lit(k).alias("diagnosis_rank"),
                F.col(f"diagnosis_poa_{k}").alias("present_on_admit_code"),
            )
            for k in range(1, N_SLOTS + 1)
        ]
    )
    condition_date = F.coalesce(
        "admission_date", "claim_start_date", "claim_line_start_date",
        "discharge_date", "claim_end_date", "claim_line_end_date",
    )
    dx = mc.select(
        "claim_id",
        "patient_id",
        condition_date.alias("condition_date"),
        F.col("diagnosis_code_type").alias("code_type"),
        "data_source",
        F.inline(slots),
    ).filter(F.col("code").isNotNull())
    return dx.join(_encounter_ids(claim_data), ["claim_id", "patient_id"], "left").distinct()


def core_condition(mc: DataFrame, claim_data: DataFrame, icd10cm: DataFrame, poa: DataFrame) -> DataFrame:
    """One row per distinct diagnosis of a claim line with rank, POA, encounter and descriptions.

    Repeats go before the descriptions come, which must be distinct: no text is shuffled.
    """
    return (
        claim_diagnoses(mc, claim_data)
        .join(icd10cm, "code", "left")
        .join(poa, "present_on_admit_code", "left")
        .select(
            "encounter_id",
            "claim_id",
            "patient_id",
            "condition_date",
            F.lit(CONDITION_TYPE).alias("condition_type"),
            "code_type",
            "code",
            "description",
            "diagnosis_rank",
            "present_on_admit_code",
            "present_on_admit_description",
            "data_source",
        )
    )


def claim_procedures(mc: DataFrame, claim_data: DataFrame) -> DataFrame:
    """Distinct ICD procedures of claim lines with their date, NPI and encounter."""
    slots = F.array(
        *[
            F.struct(
                F.col(f"procedure_code_{k}").alias("code"),
                F.col(f"procedure_date_{k}").alias("procedure_date"),
            )
            for k in range(1, N_SLOTS + 1)
        ]
    )
    px = mc.select(
        "claim_id",
        "patient_id",
        F.col("procedure_code_type").alias("code_type"),
        F.col("rendering_npi").alias("practitioner_npi"),
        "data_source",
        F.inline(slots),
    ).filter(F.col("code").isNotNull())
    return px.join(_encounter_ids(claim_data), ["claim_id", "patient_id"], "left").distinct()


def core_procedure(mc: DataFrame, claim_data: DataFrame, icd10pcs: DataFrame) -> DataFrame:
    """One row per distinct ICD procedure of a claim line with its date, NPI, encounter and description.

    As in ``core_condition``, repeats go before the distinct descriptions come.
    """
    return claim_procedures(mc, claim_data).join(icd10pcs, "code", "left").select(
        "encounter_id",
        "claim_id",
        "patient_id",
        "procedure_date",
        "code_type",
        "code",
        "description",
        "practitioner_npi",
        "data_source",
    )


def core_encounter(core_claims: DataFrame, grouper: DataFrame, descriptions: dict[str, DataFrame]) -> DataFrame:
    """One row per encounter with summed cost and the encounter's codes and descriptions.

    The measure joins the claim rows to the encounter grouper a
    second time, so each amount counts once per grouper row of its line. That
    multiplicity is computed per (claim, line, patient) and used as a weight,
    instead of materialising the repeated rows.
    """
    key = ["claim_id", "claim_line_number", "patient_id"]
    per_line = grouper.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_weight"),
        F.max("encounter_start_date").alias("_start"),
        F.max("encounter_end_date").alias("_end"),
        F.max("encounter_admit_source_code").alias("_asc"),
        F.max("encounter_admit_type_code").alias("_atc"),
        F.max("encounter_discharge_disposition_code").alias("_ddc"),
    )
    rows = core_claims.filter(F.col("encounter_id").isNotNull()).join(per_line, key, "left")

    def weighted(c: str) -> Column:
        return F.sum(F.col(c) * F.col("_weight")).cast(MONEY_SUM).alias(c)

    enc = rows.groupBy("encounter_id").agg(
        F.max("patient_id").alias("patient_id"),
        F.max("encounter_type").alias("encounter_type"),
        F.max("_start").alias("encounter_start_date"),
        F.max("_end").alias("encounter_end_date"),
        F.max("_asc").alias("admit_source_code"),
        F.max("_atc").alias("admit_type_code"),
        F.max("_ddc").alias("discharge_disposition_code"),
        F.max("rendering_npi").alias("rendering_npi"),
        F.max("billing_npi").alias("billing_npi"),
        F.max("facility_npi").alias("facility_npi"),
        F.max("ms_drg_code").alias("ms_drg_code"),
        F.max("apr_drg_code").alias("apr_drg_code"),
        F.max("paid_date").alias("paid_date"),
        weighted("paid_amount"),
        weighted("allowed_amount"),
        weighted("charge_amount"),
        weighted("total_cost_amount"),
        F.max("data_source").alias("data_source"),
    )
    for code_col in ["admit_source_code", "admit_type_code", "discharge_disposition_code", "ms_drg_code", "apr_drg_code"]:
        enc = enc.join(descriptions[code_col], code_col, "left")
    return enc.select(
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_start_date",
        "encounter_end_date",
        "admit_source_code",
        "admit_source_description",
        "admit_type_code",
        "admit_type_description",
        "discharge_disposition_code",
        "discharge_disposition_description",
        "rendering_npi",
        "billing_npi",
        "facility_npi",
        "ms_drg_code",
        "ms_drg_description",
        "apr_drg_code",
        "apr_drg_description",
        "paid_date",
        "paid_amount",
        "allowed_amount",
        "charge_amount",
        "total_cost_amount",
        "data_source",
    )


def add_professional_cost(encounters: DataFrame, mc: DataFrame, stitched: DataFrame, professional: DataFrame) -> DataFrame:
    """Encounters whose amounts also hold the professional claims that fit only them, each line once."""
    claim = ["patient_id", "claim_id"]
    amounts = ["paid_amount", "allowed_amount", "charge_amount", "total_cost_amount"]
    facility = stitched.where("encounter_id IS NOT NULL").select(*claim)
    matched = professional.where("encounter_count = 1").select(*claim, "encounter_id").join(facility, claim, "left_anti")
    added = (
        mc.groupBy(*claim)
        .agg(*[F.sum(c).alias(c) for c in amounts])
        .join(matched, claim)
        .groupBy("encounter_id")
        .agg(*[F.sum(c).alias(f"_{c}") for c in amounts])
    )
    total = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), c, f"_{c}").cast(MONEY_SUM) for c in amounts}
    return encounters.join(added, "encounter_id", "left").withColumns(total).select(*encounters.columns)


def core_provider(mc: DataFrame, provider: DataFrame, once: bool = False) -> DataFrame:
    """Directory rows of the NPIs seen on claims, once per role (facility, rendering, billing).

    With ``once``, an NPI has one row: its least directory row.
    """
    roles = [
        mc.select(F.col(c).alias("npi")).filter(F.col("npi").isNotNull()).distinct()
        for c in ("facility_npi", "rendering_npi", "billing_npi")
    ]
    seen = roles[0].unionByName(roles[1]).unionByName(roles[2])
    if once:
        least = F.min(F.struct(*provider.columns))
        return provider.join(seen, "npi", "left_semi").groupBy("npi").agg(least.alias("_row")).select("_row.*")
    return provider.join(seen, "npi", "inner").select(*provider.columns)
