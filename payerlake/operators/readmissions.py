"""Hospital readmissions: which acute stays are followed by another within 30 days.

An encounter must pass twelve data-quality checks to be measured. A qualified
stay is paired with the patient's next qualified stay; the pair counts as a
30-day readmission when the next admission comes within 30 days of discharge,
and as unplanned when the next stay was not planned. Index eligibility
(discharge early enough, discharged alive and not transferred, no excluded
diagnosis group) is reported alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payerlake.functions.day_ranges import day_ranges, interval_ranges, used_levels
from payerlake.functions.ordered import day_bucket, next_row, sort_key
from payerlake.operators.core import claim_diagnoses, claim_procedures
from payerlake.sources.lookups import Lookups

EXCLUDED_DISCHARGES = ["02", "07", "20"]
DIED = "20"
WINDOW_DAYS = 30
COHORT_RANKS = ["Surgery/Gynecology", "Cardiorespiratory", "Cardiovascular", "Neurology", "Medicine"]
DEFAULT_COHORT = "Medicine"


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def _code_map(lk: Lookups, set_name: str, out: str) -> DataFrame:
    """code -> one category of a value set (the smallest when a code repeats)."""
    m = lk.value_set.filter(F.col("set_name") == set_name).groupBy("code").agg(F.min("category").alias(out))
    return lk.small("value_set", m)


def _members(lk: Lookups, set_name: str, col: str) -> DataFrame:
    return lk.members(set_name, F.col("code").alias(col)).distinct()


def readmit_encounters(core_encounter: DataFrame) -> DataFrame:
    return (
        core_encounter.filter(F.col("encounter_type") == "acute inpatient")
        .select(
            "encounter_id",
            "patient_id",
            F.col("encounter_start_date").alias("admit_date"),
            F.col("encounter_end_date").alias("discharge_date"),
            "discharge_disposition_code",
            "facility_npi",
            "ms_drg_code",
            "paid_amount",
        )
        .distinct()
    )


def readmit_diagnoses(mc: DataFrame, core_claims: DataFrame, claim_data: DataFrame) -> DataFrame:
    """Distinct (encounter, code, rank) of ICD-10-CM diagnoses on acute inpatient institutional claims.

    Only these claims are unpivoted; they are a small part of all claims.
    """
    inpatient = core_claims.filter(
        (F.col("claim_type") == "institutional") & (F.col("encounter_type") == "acute inpatient")
    ).select("claim_id")
    lines = mc.filter(F.col("diagnosis_code_type") == "icd-10-cm").join(inpatient, "claim_id", "left_semi")
    return claim_diagnoses(lines, claim_data).select("encounter_id", "code", "diagnosis_rank").distinct()


def readmit_diagnosis_ccs(encounters: DataFrame, diagnoses: DataFrame, lk: Lookups) -> DataFrame:
    """Per encounter: number of primary diagnoses and, when exactly one, its validity and CCS."""
    primary = (
        diagnoses.filter(F.col("diagnosis_rank") == 1)
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("primary_dx_count"), F.min("code").alias("_code"))
    )
    valid = lk.codes("icd_10_cm").select(F.col("code").alias("_code"), F.lit(1).alias("_valid"))
    ccs = _code_map(lk, "ccs_dx", "_ccs").withColumnRenamed("code", "_code")
    one = F.col("primary_dx_count") == 1
    return (
        encounters.select("encounter_id")
        .join(primary, "encounter_id", "left")
        .join(valid, "_code", "left")
        .join(ccs, "_code", "left")
        .select(
            "encounter_id",
            F.coalesce(F.col("primary_dx_count"), F.lit(0)).cast("long").alias("primary_dx_count"),
            F.when(one, F.col("_code")).alias("diagnosis_code"),
            F.when(one, F.coalesce(F.col("_valid"), F.lit(0))).alias("valid_icd_10_cm_flag"),
            F.when(one, F.col("_ccs")).alias("ccs_diagnosis_category"),
        )
    )


def readmit_procedure_ccs(mc: DataFrame, claim_data: DataFrame, lk: Lookups) -> DataFrame:
    """Distinct (encounter, ICD-10-PCS code) with validity and CCS procedure category, from claims of encounters."""
    stays = claim_data.filter(F.col("encounter_id").isNotNull())
    lines = mc.filter(F.col("procedure_code_type") == "icd-10-pcs").join(stays, ["claim_id", "patient_id"], "left_semi")
    valid = lk.codes("icd_10_pcs").select(F.col("code").alias("procedure_code"), F.lit(1).alias("_valid"))
    ccs = _code_map(lk, "ccs_pr", "ccs_procedure_category").withColumnRenamed("code", "procedure_code")
    return (
        claim_procedures(lines, stays)
        .select("encounter_id", F.col("code").alias("procedure_code"))
        .distinct()
        .join(valid, "procedure_code", "left")
        .join(ccs, "procedure_code", "left")
        .select(
            "encounter_id",
            "procedure_code",
            F.coalesce(F.col("_valid"), F.lit(0)).alias("valid_icd_10_pcs_flag"),
            "ccs_procedure_category",
        )
    )


def encounter_overlaps(encounters: DataFrame) -> DataFrame:
    """Pairs of a patient's encounters where an end point of one lies within the other.

    Each encounter's dates become a few day ranges, joined to the ranges that hold the
    admit and discharge days of the patient's encounters. Every joined row is an overlap,
    so the work grows with the pairs found, not with all pairs or with the days of a stay.
    """
    dated = encounters.filter(F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull()).select(
        "patient_id", "encounter_id", "admit_date", "discharge_date"
    )
    covering = dated.select(
        "patient_id",
        F.col("encounter_id").alias("_cover"),
        F.inline(interval_ranges(F.col("admit_date"), F.col("discharge_date"))),
    )
    ends = (
        dated.select(
            "patient_id",
            F.col("encounter_id").alias("_probe"),
            F.explode(F.array_distinct(F.array("admit_date", "discharge_date"))).alias("_day"),
        )
        .join(used_levels(covering, "patient_id"), "patient_id")
        .select("patient_id", "_probe", F.inline(day_ranges(F.col("_day"), F.col("levels"))))
    )
    return (
        covering.join(ends, ["patient_id", "level", "slot"], "inner")
        .filter(F.col("_cover") != F.col("_probe"))
        .select(
            "patient_id",
            F.least("_cover", "_probe").alias("encounter_id_a"),
            F.greatest("_cover", "_probe").alias("encounter_id_b"),
        )
        .distinct()
    )


def overlapping_encounters(encounters: DataFrame) -> DataFrame:
    """``encounter_id`` of every stay whose dates overlap with another stay of the patient.

    An end point of one stay must lie within the other. Instead of building pairs,
    each patient's end points and stays are counted per day and summed over the days in
    order: a stay overlaps if its dates hold more end points than its own two, or if
    more stays than itself cover one of its end points.
    """
    stays = (
        encounters.filter(F.col("patient_id").isNotNull() & F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull())
        .select("patient_id", "encounter_id", "admit_date", "discharge_date")
        .distinct()
        .withColumn("_valid", _flag(F.col("admit_date") <= F.col("discharge_date")))
    )
    point = F.struct(F.col("admit_date").alias("_day"), F.col("_valid").alias("_start"), F.lit(0).alias("_end"))
    other = F.struct(F.col("discharge_date").alias("_day"), F.lit(0).alias("_start"), F.col("_valid").alias("_end"))
    days = (
        stays.select("patient_id", F.inline(F.array(point, other)))
        .groupBy("patient_id", "_day")
        .agg(F.count(F.lit(1)).alias("_points"), F.sum("_start").alias("_starts"), F.sum("_end").alias("_ends"))
    )
    upto = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        "patient_id",
        "_day",
        F.sum("_points").over(upto).alias("_upto"),
        (F.sum("_points").over(upto) - F.col("_points")).alias("_before"),
        (F.sum("_starts").over(upto) - F.sum("_ends").over(upto) + F.col("_ends")).alias("_covering"),
    )
    first = days.select("patient_id", F.col("_day").alias("admit_date"), "_before", F.col("_covering").alias("_at_admit"))
    last = days.select("patient_id", F.col("_day").alias("discharge_date"), "_upto", F.col("_covering").alias("_at_discharge"))
    holds_others = (F.col("_valid") == 1) & (F.col("_upto") - F.col("_before") > 2)
    is_covered = F.greatest("_at_admit", "_at_discharge") > F.col("_valid")
    return (
        stays.join(first, ["patient_id", "admit_date"])
        .join(last, ["patient_id", "discharge_date"])
        .filter(holds_others | is_covered)
        .select("encounter_id")
        .distinct()
    )


DQ_FLAGS = [
    "missing_admit_date_flag",
    "missing_discharge_date_flag",
    "admit_after_discharge_flag",
    "missing_discharge_disposition_code_flag",
    "invalid_discharge_disposition_code_flag",
    "missing_primary_diagnosis_flag",
    "multiple_primary_diagnoses_flag",
    "invalid_primary_diagnosis_code_flag",
    "no_diagnosis_ccs_flag",
    "overlaps_with_another_encounter_flag",
    "missing_ms_drg_flag",
    "invalid_ms_drg_flag",
]


def readmit_data_quality(
    encounters: DataFrame, diagnosis_ccs: DataFrame, lk: Lookups
) -> DataFrame:
    """Twelve 0/1 quality flags per encounter; any flag disqualifies it."""
    disp = lk.codes("discharge_disposition").select(
        F.col("code").alias("discharge_disposition_code"), F.lit(1).alias("_disp_ok")
    )
    drg = lk.codes("ms_drg").select(F.col("code").alias("ms_drg_code"), F.lit(1).alias("_drg_ok"))
    overlapping = overlapping_encounters(encounters).withColumn("_overlap", F.lit(1))
    rows = (
        encounters.join(diagnosis_ccs, "encounter_id", "left")
        .join(disp, "discharge_disposition_code", "left")
        .join(drg, "ms_drg_code", "left")
        .join(overlapping, "encounter_id", "left")
    )
    n = F.col("primary_dx_count")
    flags = {
        "missing_admit_date_flag": F.col("admit_date").isNull(),
        "missing_discharge_date_flag": F.col("discharge_date").isNull(),
        "admit_after_discharge_flag": F.col("admit_date") > F.col("discharge_date"),
        "missing_discharge_disposition_code_flag": F.col("discharge_disposition_code").isNull(),
        "invalid_discharge_disposition_code_flag": F.col("discharge_disposition_code").isNotNull()
        & F.col("_disp_ok").isNull(),
        "missing_primary_diagnosis_flag": n == 0,
        "multiple_primary_diagnoses_flag": n > 1,
        "invalid_primary_diagnosis_code_flag": (n == 1) & (F.col("valid_icd_10_cm_flag") == 0),
        "no_diagnosis_ccs_flag": F.col("ccs_diagnosis_category").isNull(),
        "overlaps_with_another_encounter_flag": F.col("_overlap").isNotNull(),
        "missing_ms_drg_flag": F.col("ms_drg_code").isNull(),
        "invalid_ms_drg_flag": F.col("_drg_ok").isNull(),
    }
    cols = [_flag(c).alias(k) for k, c in flags.items()]
    out = rows.select("encounter_id", F.col("ccs_diagnosis_category").alias("diagnosis_ccs"), *cols)
    return out.select(
        "encounter_id",
        "diagnosis_ccs",
        F.greatest(*[F.col(k) for k in DQ_FLAGS]).alias("disqualified_encounter_flag"),
        *DQ_FLAGS,
    )


def index_admissions(encounters: DataFrame, diagnosis_ccs: DataFrame, lk: Lookups) -> DataFrame:
    """Encounters that can open a 30-day window.

    Discharged at least 30 days before the latest discharge in the data, not
    discharged as a transfer or death, and no excluded diagnosis group.
    """
    latest = encounters.agg(F.max("discharge_date").alias("_latest"))
    excluded = _members(lk, "ccs_dx_exclusion", "ccs_diagnosis_category")
    time_ok = encounters.crossJoin(F.broadcast(latest)).filter(
        F.col("discharge_date") <= F.date_sub(F.col("_latest"), WINDOW_DAYS)
    )
    disp_ok = ~F.coalesce(F.col("discharge_disposition_code").isin(EXCLUDED_DISCHARGES), F.lit(False))
    not_excluded = diagnosis_ccs.join(excluded, "ccs_diagnosis_category", "left_semi").select("encounter_id")
    return time_ok.filter(disp_ok).select("encounter_id").join(not_excluded, "encounter_id", "left_anti").distinct()


def planned_encounters(diagnosis_ccs: DataFrame, procedure_ccs: DataFrame, lk: Lookups) -> DataFrame:
    """Encounters whose stay counts as planned."""
    px_always = procedure_ccs.join(
        _members(lk, "ccs_pr_always_planned", "ccs_procedure_category"), "ccs_procedure_category", "left_semi"
    ).select("encounter_id")
    dx_always = diagnosis_ccs.join(
        _members(lk, "ccs_dx_always_planned", "ccs_diagnosis_category"), "ccs_diagnosis_category", "left_semi"
    ).select("encounter_id")
    potential = procedure_ccs.join(
        _members(lk, "ccs_pr_potentially_planned", "ccs_procedure_category"), "ccs_procedure_category", "left_semi"
    ).select("encounter_id").unionByName(
        procedure_ccs.join(
            _members(lk, "icd_10_pcs_potentially_planned", "procedure_code"), "procedure_code", "left_semi"
        ).select("encounter_id")
    )
    acute = diagnosis_ccs.join(
        _members(lk, "ccs_dx_acute", "ccs_diagnosis_category"), "ccs_diagnosis_category", "left_semi"
    ).select("encounter_id").unionByName(
        diagnosis_ccs.join(_members(lk, "icd_10_cm_acute", "diagnosis_code"), "diagnosis_code", "left_semi").select(
            "encounter_id"
        )
    )
    confirmed = potential.join(acute, "encounter_id", "left_anti")
    return px_always.unionByName(dx_always).unionByName(confirmed).distinct()


def specialty_cohort(
    encounters: DataFrame, diagnosis_ccs: DataFrame, procedure_ccs: DataFrame, lk: Lookups
) -> DataFrame:
    """One cohort per encounter: surgery first, then three diagnosis cohorts, else Medicine."""
    members = lk.value_set.filter(F.col("set_name") == "specialty_cohort")
    cohorts = members.filter(F.col("category").isNotNull())
    rank = F.lit(None).cast("int")
    for i, name in enumerate(COHORT_RANKS):
        rank = F.when(F.col("category") == name, F.lit(i + 1)).otherwise(rank)
    surgical_ccs = lk.small(
        "value_set",
        members.filter(F.col("extra") == "procedure")
        .select(F.col("code").alias("ccs_procedure_category"))
        .distinct(),
    )
    surgical_codes = _members(lk, "icd_10_pcs_surgery_gynecology", "procedure_code")
    by_procedure = (
        procedure_ccs.join(surgical_codes, "procedure_code", "left_semi")
        .select("encounter_id")
        .unionByName(procedure_ccs.join(surgical_ccs, "ccs_procedure_category", "left_semi").select("encounter_id"))
        .withColumn("_rank", F.lit(1))
    )
    dx_cohorts = lk.small(
        "value_set",
        cohorts.filter(F.col("extra") == "diagnosis")
        .select(F.col("code").alias("ccs_diagnosis_category"), rank.alias("_rank"))
        .filter(F.col("_rank").isNotNull())
        .distinct(),
    )
    by_diagnosis = diagnosis_ccs.join(dx_cohorts, "ccs_diagnosis_category", "inner").select("encounter_id", "_rank")
    best = by_procedure.unionByName(by_diagnosis).groupBy("encounter_id").agg(F.min("_rank").alias("_rank"))
    name = F.lit(DEFAULT_COHORT)
    for i, cohort in enumerate(COHORT_RANKS):
        name = F.when(F.col("_rank") == i + 1, F.lit(cohort)).otherwise(name)
    return encounters.select("encounter_id").join(best, "encounter_id", "left").select(
        "encounter_id", name.alias("specialty_cohort")
    )


AUGMENTED_COLUMNS = [
    "encounter_id",
    "patient_id",
    "admit_date",
    "discharge_date",
    "discharge_disposition_code",
    "facility_npi",
    "ms_drg_code",
    "paid_amount",
    "length_of_stay",
    "index_admission_flag",
    "planned_flag",
    "specialty_cohort",
    "died_flag",
    "diagnosis_ccs",
    "disqualified_encounter_flag",
    *DQ_FLAGS,
]


def encounter_augmented(
    encounters: DataFrame,
    quality: DataFrame,
    index: DataFrame,
    planned: DataFrame,
    cohort: DataFrame,
) -> DataFrame:
    """Encounters with length of stay, index, planned, died and cohort flags and all quality flags."""
    return (
        encounters.join(quality, "encounter_id", "left")
        .join(index.withColumn("_index", F.lit(1)), "encounter_id", "left")
        .join(planned.withColumn("_planned", F.lit(1)), "encounter_id", "left")
        .join(cohort, "encounter_id", "left")
        .withColumn("length_of_stay", F.datediff("discharge_date", "admit_date"))
        .withColumn("index_admission_flag", F.coalesce(F.col("_index"), F.lit(0)))
        .withColumn("planned_flag", F.coalesce(F.col("_planned"), F.lit(0)))
        .withColumn("died_flag", _flag(F.col("discharge_disposition_code") == DIED))
        .select(*AUGMENTED_COLUMNS)
    )


NEXT_STAY_FIELDS = [
    ("encounter_id", "readmission_encounter_id"),
    ("admit_date", "readmission_admit_date"),
    ("discharge_date", "readmission_discharge_date"),
    ("discharge_disposition_code", "readmission_discharge_disposition_code"),
    ("facility_npi", "readmission_facility"),
    ("ms_drg_code", "readmission_ms_drg"),
    ("length_of_stay", "readmission_length_of_stay"),
    ("index_admission_flag", "readmission_index_admission_flag"),
    ("planned_flag", "readmission_planned_flag"),
    ("specialty_cohort", "readmission_specialty_cohort"),
    ("died_flag", "readmission_died_flag"),
    ("diagnosis_ccs", "readmission_diagnosis_ccs"),
]


def _with_next(stays: DataFrame, fields: list[str]) -> DataFrame:
    """Each stay with ``_next``: the patient's following stay in (admit, discharge) order."""
    keyed = stays.withColumn("_key", sort_key(F.col("admit_date"), F.col("discharge_date"), F.col("encounter_id")))
    keyed = keyed.withColumn("_bucket", day_bucket(F.col("admit_date"), F.col("discharge_date")))
    keyed = keyed.withColumn("_payload", F.struct(*[F.col(c) for c in fields]))
    known = keyed.filter(F.col("patient_id").isNotNull())
    paired = next_row(known, ["patient_id"], "_bucket", "_key", "_payload", "_next")
    lonely = keyed.filter(F.col("patient_id").isNull()).withColumn(
        "_next", F.lit(None).cast(keyed.schema["_payload"].dataType)
    )
    return paired.unionByName(lonely)


def readmission_summary(augmented: DataFrame) -> DataFrame:
    """Each qualified stay paired with the patient's next qualified stay."""
    qualified = augmented.filter(F.col("disqualified_encounter_flag") == 0)
    paired = _with_next(qualified, [src for src, _ in NEXT_STAY_FIELDS])
    days = F.datediff(F.col("_next.admit_date"), F.col("discharge_date"))
    within = days <= WINDOW_DAYS
    return paired.select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "discharge_disposition_code",
        "facility_npi",
        "ms_drg_code",
        "paid_amount",
        "length_of_stay",
        "index_admission_flag",
        "planned_flag",
        "specialty_cohort",
        "died_flag",
        "diagnosis_ccs",
        _flag(F.col("_next").isNotNull()).alias("had_readmission_flag"),
        days.alias("days_to_readmit"),
        _flag(within).alias("readmit_30_flag"),
        _flag(within & (F.col("_next.planned_flag") == 0)).alias("unplanned_readmit_30_flag"),
        *[F.col(f"_next.{src}").alias(dst) for src, dst in NEXT_STAY_FIELDS],
    )


def readmission_crude(encounters: DataFrame, within_window: bool = False) -> DataFrame:
    """Crude pairing over encounters with valid dates and no overlap, no clinical logic.

    The 30-day flag is defined with the two dates of its difference swapped, so any
    later stay counts. With ``within_window``, only one within 30 days does.
    """
    valid = encounters.filter(
        F.col("admit_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("admit_date") <= F.col("discharge_date"))
    ).join(overlapping_encounters(encounters), "encounter_id", "left_anti")
    paired = _with_next(valid, ["encounter_id", "admit_date"])
    has_next = F.col("_next").isNotNull()
    days = F.datediff(F.col("_next.admit_date"), F.col("discharge_date"))
    return paired.select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        _flag(has_next).alias("had_readmission_flag"),
        days.alias("days_to_readmit"),
        _flag(has_next & ((days if within_window else -days) <= WINDOW_DAYS)).alias("readmit_30_flag"),
    )
