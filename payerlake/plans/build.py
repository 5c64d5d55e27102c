"""Full build: every enabled mart from the three inputs and lookups.

A build writes every table to the staging folder, runs the declared output tests
there (a failure of severity 'error' fails the build, a warning only reports), and
only then replaces the last run, in a folder or in catalog tables. The folder build
also appends the risk scores and factors to their history tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.config import Config
from payerlake.operators import constraints as cons
from payerlake.plans.columns import PUBLISHED_COLUMNS
from payerlake.plans.marts import Marts
from payerlake.sources.sinks import save_table, snapshot_append, write_marts

# Tables written per mart, in build order.
MART_TABLES: dict[str, list[str]] = {
    "service_category": [
        "service_category_grouper",
        "service_input_tests",
        "service_input_results",
        "multi_category_claims",
        "multi_category_lines",
    ],
    "encounter": [
        "inpatient_claims",
        "stitch_encounters",
        "encounter_dates",
        "attach_professional_claims",
        "claim_encounter_crosswalk",
        "encounter_attributes",
        "claim_encounter_data",
        "encounter_grouper",
        "encounter_quality_summary",
    ],
    "core": [
        "core_eligibility",
        "core_patient",
        "core_medical_claim",
        "core_pharmacy_claim",
        "core_condition",
        "core_procedure",
        "core_encounter",
        "core_provider",
    ],
    "member_months": ["member_months"],
    "pmpm": ["patient_spend", "spend_pivot_level_1", "spend_pivot_level_2", "pmpm_prep", "pmpm"],
    "readmissions": [
        "readmit_encounters",
        "readmit_diagnosis_ccs",
        "readmit_procedure_ccs",
        "encounter_overlaps",
        "readmit_data_quality",
        "index_admissions",
        "planned_encounters",
        "specialty_cohort",
        "encounter_augmented",
        "readmission_summary",
        "readmission_crude",
    ],
    "ccsr": [
        "ccsr_diagnosis_map",
        "ccsr_procedure_map",
        "ccsr_condition_long",
        "ccsr_condition_singular",
        "ccsr_condition_wide",
        "ccsr_procedure_long",
        "ccsr_procedure_wide",
    ],
    "chronic_conditions": [
        "cms_chronic_long",
        "cms_chronic_wide",
        "condition_history_long",
        "condition_history_wide",
    ],
    "cms_hcc": [
        "hcc_members",
        "hcc_eligible_conditions",
        "hcc_mapping",
        "hcc_hierarchy",
        "hcc_demographic_factors",
        "hcc_disease_factors",
        "hcc_enrollment_interactions",
        "hcc_disabled_interactions",
        "hcc_disease_interactions",
        "hcc_count_factors",
        "patient_risk_factors",
        "patient_risk_scores",
    ],
    "claims_date_profiling": ["date_summary", "date_issues", "claims_without_enrollment"],
    "data_profiling": ["dq_test_detail", "dq_test_result", "dq_summary", "dq_use_case"],
}

# Output tests per table.
TABLE_RULES = {
    "pmpm": cons.PMPM_RULES,
    "pmpm_prep": cons.PMPM_PREP_RULES,
    "patient_risk_scores": cons.RISK_SCORE_RULES,
    "hcc_members": cons.HCC_MEMBER_RULES,
    "hcc_eligible_conditions": cons.HCC_CONDITION_RULES,
    "ccsr_condition_long": cons.CCSR_LONG_RULES,
    "cms_chronic_long": cons.CHRONIC_LONG_RULES,
}


# Tables published in the catalog: per mart its schema, and per table its name there.
CATALOG_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "core": ("core", {
        "core_medical_claim": "medical_claim",
        "core_pharmacy_claim": "pharmacy_claim",
        "core_eligibility": "eligibility",
        "core_patient": "patient",
        "core_condition": "condition",
        "core_procedure": "procedure",
        "core_encounter": "encounter",
        "core_provider": "provider",
    }),
    "member_months": ("member_months", {"member_months": "member_months"}),
    "pmpm": ("pmpm", {"pmpm_prep": "pmpm_prep", "pmpm": "pmpm"}),
    "readmissions": ("readmissions", {
        "encounter_augmented": "encounter_augmented",
        "readmission_summary": "readmission_summary",
    }),
    "cms_hcc": ("cms_hcc", {
        "patient_risk_factors": "patient_risk_factors",
        "patient_risk_scores": "patient_risk_scores",
    }),
    "service_category": ("service_category", {"service_category_grouper": "service_category_grouper"}),
    "encounter": ("claims_preprocessing", {"encounter_grouper": "encounter_grouper"}),
    "ccsr": ("ccsr", {
        "ccsr_condition_long": "long_condition_category",
        "ccsr_condition_singular": "singular_condition_category",
        "ccsr_procedure_long": "long_procedure_category",
    }),
    "chronic_conditions": ("chronic_conditions", {
        "cms_chronic_long": "cms_chronic_conditions_long",
        "cms_chronic_wide": "cms_chronic_conditions_wide",
    }),
    "data_profiling": ("data_profiling", {
        "dq_test_detail": "test_detail",
        "dq_test_result": "test_result",
        "dq_summary": "summary",
    }),
    "claims_date_profiling": ("claims_profiling", {
        "date_summary": "date_summary",
        "date_issues": "date_issues",
        "claims_without_enrollment": "claims_without_enrollment",
    }),
}


def stage_and_test(m: Marts, names: list[str]) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Write the named tables to the staging folder and run their output tests on them.

    Tables are built in the order of ``MART_TABLES``, and later ones read the written rows of
    earlier ones instead of computing them again. Raises ConstraintViolation if a rule of
    severity 'error' fails. Returns the staged tables and one row per table and rule, or None
    if no table has rules.
    """
    staged = {}
    for name in sorted(names, key=[t for tables in MART_TABLES.values() for t in tables].index):
        staged[name] = m.stage.once(name, getattr(m, name))
        setattr(m, name, staged[name])
    checks = [
        cons.check_constraints(staged[name], rules).withColumn("table", F.lit(name))
        for name, rules in TABLE_RULES.items()
        if name in staged
    ]
    if not checks:
        return staged, None
    results = m.stage("output_tests", reduce(DataFrame.unionByName, checks))
    cons.enforce(results)
    return staged, results


def full_mart_build(
    spark: SparkSession, location: str, out: str, cfg: Config | None = None, history: str | None = None
) -> DataFrame:
    """Build, test, publish and snapshot every enabled mart; returns (mart, table, rows, rules_not_passed).

    Tables reach ``out`` only after all of them are built and tested, so a failing
    build leaves the last run as it was.
    """
    cfg = cfg or Config()
    m = Marts.read(spark, location, cfg)
    mart_of = {t: mart for mart, names in MART_TABLES.items() if mart in cfg.marts for t in names}
    try:
        staged, results = stage_and_test(m, list(mart_of))
        not_passed = {}
        if results is not None:
            write_marts({"output_tests": results}, out, cfg.output_prefix)
            not_passed = {r["table"]: r["count"] for r in results.filter("status != 'pass'").groupBy("table").count().collect()}
        paths = write_marts(staged, out, cfg.output_prefix)
    finally:
        m.stage.discard()
    if "cms_hcc" in cfg.marts:
        history = history or os.path.join(out, "history")
        for name in ("patient_risk_scores", "patient_risk_factors"):
            snapshot_append(spark, spark.read.parquet(paths[name]), os.path.join(history, name))
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(mart_of[t]).alias("mart"), F.lit(t).alias("table"), "rows",
            F.lit(not_passed.get(t, 0)).alias("rules_not_passed"),
        )
        for t, path in paths.items()
    ])


def catalog_mart_build(
    spark: SparkSession, schema: str, cfg: Config | None = None, location: str | None = None
) -> DataFrame:
    """Build the marts from catalog tables and publish them in one schema per mart.

    ``schema`` holds the inputs and code sets under their own names. The marts and the
    prefix of their schemas (``p`` gives ``p_core``) come from ``cfg``. As in
    ``full_mart_build``, nothing is replaced before all tables are built and tested.
    ``location`` is where the data of the saved tables goes, if not to the catalog's own
    place. Returns (schema_name, table_name, row_count) as read back.
    """
    cfg = cfg or Config()
    m = Marts.read_catalog(spark, schema, cfg)
    targets = {
        table: (f"{cfg.output_prefix}_{mart_schema}" if cfg.output_prefix else mart_schema, name)
        for mart, (mart_schema, tables) in CATALOG_TABLES.items()
        if mart in cfg.marts
        for table, name in tables.items()
    }
    try:
        staged, _ = stage_and_test(m, list(targets))
        for table, target in targets.items():
            save_table(staged[table].select(*PUBLISHED_COLUMNS.get(table, ["*"])), *target, location)
    finally:
        m.stage.discard()
    return reduce(DataFrame.unionByName, [
        spark.table(f"{mart_schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(mart_schema).alias("schema_name"), F.lit(name).alias("table_name"), "row_count"
        )
        for mart_schema, name in targets.values()
    ])
