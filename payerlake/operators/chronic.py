"""Chronic conditions: CMS chronic-condition flags from inpatient encounters
and fills, and a condition history (first and last diagnosis) over all claims.

Evidence is a union of small (encounter, code) rows joined once to the rule
table, never a product of an encounter's diagnoses and procedures.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import strip_dots
from payerlake.sources.lookups import Lookups

OUTPUT = [
    "patient_id",
    "encounter_id",
    "encounter_start_date",
    "chronic_condition_type",
    "condition_category",
    "condition",
    "data_source",
]
RULE_FIELDS = ["chronic_condition_type", "condition_category", "condition"]
HIV = "Human Immunodeficiency Virus and/or Acquired Immunodeficiency Syndrome (HIV/AIDS)"
HIV_SCREENING_CODE = "R75"
OUD = "Opioid Use Disorder (OUD)"
NALTREXONE = "Naltrexone"
SUBSTANCE_USE = ["Alcohol Use Disorders", "Drug Use Disorders"]


def _encounters(core_encounter: DataFrame) -> DataFrame:
    return (
        core_encounter.filter(F.col("encounter_type") == "acute inpatient")
        .select("patient_id", "encounter_id", "encounter_start_date", "ms_drg_code", "data_source")
        .distinct()
    )


def _evidence(encounters: DataFrame, condition: DataFrame, procedure: DataFrame | None) -> DataFrame:
    """(encounter fields, kind, code): dot-free diagnosis and procedure codes and the MS-DRG."""
    enc_ids = encounters.select("encounter_id")
    dx = (
        condition.filter(F.col("encounter_id").isNotNull())
        .select("encounter_id", F.lit("dx").alias("kind"), strip_dots(F.col("code")).alias("code"))
        .join(enc_ids, "encounter_id", "left_semi")
    )
    drg = encounters.select("encounter_id", F.lit("drg").alias("kind"), F.col("ms_drg_code").alias("code"))
    codes = dx.unionByName(drg)
    if procedure is not None:
        px = (
            procedure.filter(F.col("encounter_id").isNotNull())
            .select("encounter_id", F.lit("px").alias("kind"), strip_dots(F.col("code")).alias("code"))
            .join(enc_ids, "encounter_id", "left_semi")
        )
        codes = codes.unionByName(px)
    codes = codes.filter(F.col("code").isNotNull()).distinct()
    return codes.join(encounters.drop("ms_drg_code"), "encounter_id", "inner")


def _rule_kind():
    cs = F.col("code_system")
    return (
        F.when(cs == "ICD-10-CM", "dx").when(cs.isin("ICD-10-PCS", "HCPCS"), "px").when(cs == "MS-DRG", "drg")
    )


def cms_chronic_standard(core_encounter: DataFrame, condition: DataFrame, procedure: DataFrame, lk: Lookups) -> DataFrame:
    """Encounters matching standard Include rules, less (encounter, condition) pairs with an Exclude diagnosis."""
    evidence = _evidence(_encounters(core_encounter), condition, procedure)
    rules = lk.rules()
    include = lk.small(
        "chronic_rules",
        rules.filter((F.col("inclusion_type") == "Include") & (F.col("additional_logic") == "None"))
        .select(_rule_kind().alias("kind"), "code", *RULE_FIELDS)
        .filter(F.col("kind").isNotNull())
        .distinct(),
    )
    exclude = lk.small(
        "chronic_rules",
        rules.filter((F.col("inclusion_type") == "Exclude") & (F.col("code_system") == "ICD-10-CM"))
        .select(F.lit("dx").alias("kind"), "code", "condition")
        .distinct(),
    )
    found = evidence.join(include, ["kind", "code"], "inner").select(*OUTPUT).distinct()
    excluded = evidence.join(exclude, ["kind", "code"], "inner").select("encounter_id", "condition").distinct()
    return found.join(excluded, ["encounter_id", "condition"], "left_anti").select(*OUTPUT)


def cms_chronic_hiv(core_encounter: DataFrame, condition: DataFrame, lk: Lookups) -> DataFrame:
    """HIV/AIDS encounters; the screening code counts only for patients with another HIV diagnosis."""
    encounters = _encounters(core_encounter)
    evidence = _evidence(encounters, condition, None).filter(F.col("kind").isin("dx", "drg"))
    rules = lk.small(
        "chronic_rules",
        lk.rules()
        .filter((F.col("condition") == HIV) & (F.col("inclusion_type") == "Include"))
        .select(_rule_kind().alias("kind"), "code", *RULE_FIELDS)
        .filter(F.col("kind").isin("dx", "drg"))
        .distinct(),
    )
    hits = evidence.join(rules, ["kind", "code"], "inner")
    screening = (F.col("kind") == "dx") & (F.col("code") == HIV_SCREENING_CODE)
    direct = hits.filter(~screening)
    diagnosed = hits.filter((F.col("kind") == "dx") & ~screening).select("patient_id").distinct()
    screened = hits.filter(screening).join(diagnosed, "patient_id", "left_semi")
    return direct.select(*OUTPUT).unionByName(screened.select(*OUTPUT)).distinct()


def cms_chronic_opioid(
    core_encounter: DataFrame,
    condition: DataFrame,
    procedure: DataFrame,
    pharmacy: DataFrame,
    standard: DataFrame,
    lk: Lookups,
) -> DataFrame:
    """Opioid use disorder by diagnosis, procedure or fill, with the naltrexone exclusion.

    A patient is removed entirely when they have a naltrexone fill, an
    alcohol or drug use disorder finding, and no opioid diagnosis.
    """
    evidence = _evidence(_encounters(core_encounter), condition, procedure).filter(F.col("kind").isin("dx", "px"))
    rules = lk.rules().filter((F.col("condition") == OUD) & (F.col("inclusion_type") == "Include"))
    code_rules = lk.small(
        "chronic_rules",
        rules.select(_rule_kind().alias("kind"), "code", *RULE_FIELDS).filter(F.col("kind").isin("dx", "px")).distinct(),
    )
    ndc_rules = lk.small(
        "chronic_rules",
        rules.filter((F.col("code_system") == "NDC") & ~F.col("additional_logic").eqNullSafe(NALTREXONE))
        .select(F.col("code").alias("_ndc"), *RULE_FIELDS)
        .distinct(),
    )
    naltrexone = lk.small(
        "chronic_rules",
        lk.rules()
        .filter((F.col("code_system") == "NDC") & (F.col("additional_logic") == NALTREXONE))
        .select(F.col("code").alias("_ndc"))
        .distinct(),
    )
    coded = evidence.join(code_rules, ["kind", "code"], "inner")
    fills = pharmacy.select(
        "patient_id", strip_dots(F.col("ndc_code")).alias("_ndc"), "paid_date", "data_source"
    )
    filled = fills.join(ndc_rules, "_ndc", "inner").select(
        "patient_id",
        F.lit(None).cast("string").alias("encounter_id"),
        F.col("paid_date").alias("encounter_start_date"),
        *RULE_FIELDS,
        "data_source",
    )
    rows = coded.select(*OUTPUT).unionByName(filled.select(*OUTPUT))
    on_naltrexone = fills.join(naltrexone, "_ndc", "left_semi").select("patient_id").distinct()
    substance = standard.filter(F.col("condition").isin(SUBSTANCE_USE)).select("patient_id").distinct()
    opioid_dx = coded.filter(F.col("kind") == "dx").select("patient_id").distinct()
    removed = on_naltrexone.join(substance, "patient_id", "left_semi").join(opioid_dx, "patient_id", "left_anti")
    return rows.join(removed, "patient_id", "left_anti").distinct()


def cms_chronic_long(standard: DataFrame, hiv: DataFrame, opioid: DataFrame) -> DataFrame:
    return standard.select(*OUTPUT).unionByName(hiv.select(*OUTPUT)).unionByName(opioid.select(*OUTPUT)).distinct()


def _flags_wide(patients: DataFrame, found: DataFrame, names: list[str]) -> DataFrame:
    """Every patient with a 0/1 int column per name; ``found`` holds (patient_id, name)."""
    sets = found.groupBy("patient_id").agg(F.collect_set("name").alias("_s"))
    joined = patients.select("patient_id").join(sets, "patient_id", "left")
    cols = [F.coalesce(F.array_contains("_s", n), F.lit(False)).cast("int").alias(n) for n in names]
    return joined.select("patient_id", *cols)


def _names(df: DataFrame, col: str) -> list[str]:
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def cms_chronic_wide(patients: DataFrame, long: DataFrame, lk: Lookups) -> DataFrame:
    """Every patient with a 0/1 column per CMS condition column name, in name order."""
    mapping = lk.small(
        "chronic_rules",
        lk.chronic_rules.select("condition", F.col("condition_column_name").alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct(),
    )
    names = _names(mapping, "name")
    found = long.select("patient_id", "condition").join(mapping, "condition", "inner").select("patient_id", "name")
    return _flags_wide(patients, found, names)


def condition_history_long(condition: DataFrame, lk: Lookups) -> DataFrame:
    """First and last diagnosis date per (patient, family, condition), exact code match."""
    rules = lk.members(
        "condition_history", "code", F.col("extra").alias("condition_family"), F.col("category").alias("condition")
    ).distinct()
    return (
        condition.select("patient_id", "code", "condition_date")
        .join(rules, "code", "inner")
        .groupBy("patient_id", "condition_family", "condition")
        .agg(
            F.min("condition_date").alias("first_diagnosis_date"),
            F.max("condition_date").alias("last_diagnosis_date"),
        )
    )


def column_name(label: str) -> str:
    """Lower case, each run of non-alphanumeric characters as one underscore."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower())


def condition_history_wide(patients: DataFrame, long: DataFrame, lk: Lookups) -> DataFrame:
    """Every patient with a 0/1 column per condition of the condition-history list."""
    labels = _names(lk.members("condition_history", F.col("category").alias("c")), "c")
    names = sorted({column_name(x) for x in labels})
    to_name = F.create_map(*[v for x in labels for v in (F.lit(x), F.lit(column_name(x)))])
    found = long.select("patient_id", to_name[F.col("condition")].alias("name"))
    return _flags_wide(patients, found, names)
