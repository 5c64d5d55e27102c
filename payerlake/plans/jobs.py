"""Runnable jobs: one function per published table, each taking (spark, location).

``location`` is a folder of Parquet tables named after the inputs and
lookups (medical_claim, eligibility, pharmacy_claim, provider, terminology,
value_set, ccsr_dx_map, chronic_rules, hcc_factors). Each job builds the
marts it needs over the whole of those tables and returns its table with
the published columns, lazily where it can.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.config import Config
from payerlake.sources.inputs import table_path
from payerlake.plans.marts import Marts
from payerlake.sources.inputs import read_claims_input


def _marts(spark: SparkSession, location: str, cfg: Config | None = None) -> Marts:
    return Marts.read(spark, location, cfg)


# -- inputs --------------------------------------------------------------------
def read_medical_claims(spark: SparkSession, location: str) -> DataFrame:
    """The medical claim input conformed to its 137-column schema."""
    return read_claims_input(spark, "medical_claim", location)


# -- service categories ---------------------------------------------------------
def professional_service_labels(spark, location):
    return _marts(spark, location).professional_service_labels


def institutional_service_labels(spark, location):
    return _marts(spark, location).institutional_service_labels


def service_category_grouper(spark, location):
    return _marts(spark, location).service_category_grouper


def service_input_tests(spark, location):
    return _marts(spark, location).service_input_tests


def service_input_results(spark, location):
    return _marts(spark, location).service_input_results


def multi_category_claims(spark, location):
    return _marts(spark, location).multi_category_claims


def multi_category_lines(spark, location):
    return _marts(spark, location).multi_category_lines


# -- encounters -----------------------------------------------------------------
def inpatient_claims(spark, location):
    return _marts(spark, location).published("inpatient_claims")


def stitch_encounters(spark, location):
    return _marts(spark, location).stitch_encounters


def encounter_dates(spark, location):
    return _marts(spark, location).encounter_dates


def attach_professional_claims(spark, location):
    return _marts(spark, location).attach_professional_claims


def claim_encounter_crosswalk(spark, location):
    return _marts(spark, location).claim_encounter_crosswalk


def encounter_attributes(spark, location):
    return _marts(spark, location).published("encounter_attributes")


def claim_encounter_data(spark, location):
    return _marts(spark, location).published("claim_encounter_data")


def encounter_grouper(spark, location):
    return _marts(spark, location).published("encounter_grouper")


def encounter_quality_summary(spark, location):
    return _marts(spark, location).encounter_quality_summary


# -- core -----------------------------------------------------------------------
def core_eligibility(spark, location):
    return _marts(spark, location).core_eligibility


def core_patient(spark, location):
    return _marts(spark, location).core_patient


def core_pharmacy_claim(spark, location):
    return _marts(spark, location).core_pharmacy_claim


def core_medical_claim(spark, location):
    return _marts(spark, location).core_medical_claim


def core_condition(spark, location):
    return _marts(spark, location).core_condition


def core_procedure(spark, location):
    return _marts(spark, location).core_procedure


def core_encounter(spark, location):
    return _marts(spark, location).published("core_encounter")


def core_provider(spark, location):
    return _marts(spark, location).core_provider


# -- member months and PMPM -----------------------------------------------------
def member_months(spark, location):
    return _marts(spark, location).member_months


def patient_spend(spark, location):
    return _marts(spark, location).patient_spend


def spend_pivot_level_1(spark, location):
    return _marts(spark, location).spend_pivot_level_1


def spend_pivot_level_2(spark, location):
    return _marts(spark, location).spend_pivot_level_2


def pmpm_prep(spark, location):
    return _marts(spark, location).published("pmpm_prep")


def pmpm(spark, location):
    return _marts(spark, location).pmpm


# -- readmissions ---------------------------------------------------------------
def readmit_encounters(spark, location):
    return _marts(spark, location).readmit_encounters


def readmit_diagnosis_ccs(spark, location):
    return _marts(spark, location).readmit_diagnosis_ccs


def readmit_procedure_ccs(spark, location):
    return _marts(spark, location).readmit_procedure_ccs


def encounter_overlaps(spark, location):
    return _marts(spark, location).encounter_overlaps


def readmit_data_quality(spark, location):
    return _marts(spark, location).readmit_data_quality


def index_admissions(spark, location):
    return _marts(spark, location).index_admissions


def planned_encounters(spark, location):
    return _marts(spark, location).planned_encounters


def specialty_cohort(spark, location):
    return _marts(spark, location).specialty_cohort


def encounter_augmented(spark, location):
    return _marts(spark, location).published("encounter_augmented")


def readmission_summary(spark, location):
    return _marts(spark, location).published("readmission_summary")


def readmission_crude(spark, location):
    return _marts(spark, location).readmission_crude


# -- CMS-HCC --------------------------------------------------------------------
def hcc_members(spark, location):
    return _marts(spark, location).hcc_members


def hcc_eligible_conditions(spark, location):
    return _marts(spark, location).hcc_eligible_conditions


def hcc_mapping(spark, location):
    return _marts(spark, location).hcc_mapping


def hcc_hierarchy(spark, location):
    return _marts(spark, location).hcc_hierarchy


def hcc_demographic_factors(spark, location):
    return _marts(spark, location).hcc_demographic_factors


def hcc_disease_factors(spark, location):
    return _marts(spark, location).hcc_disease_factors


def hcc_enrollment_interactions(spark, location):
    return _marts(spark, location).hcc_enrollment_interactions


def hcc_disabled_interactions(spark, location):
    return _marts(spark, location).hcc_disabled_interactions


def hcc_disease_interactions(spark, location):
    return _marts(spark, location).hcc_disease_interactions


def hcc_count_factors(spark, location):
    return _marts(spark, location).hcc_count_factors


def patient_risk_factors(spark, location):
    return _marts(spark, location).patient_risk_factors


def patient_risk_scores(spark, location):
    return _marts(spark, location).patient_risk_scores


# -- CCSR -----------------------------------------------------------------------
def ccsr_diagnosis_map(spark, location):
    return _marts(spark, location).ccsr_diagnosis_map


def ccsr_procedure_map(spark, location):
    return _marts(spark, location).ccsr_procedure_map


def ccsr_condition_long(spark, location):
    return _marts(spark, location).ccsr_condition_long


def ccsr_condition_singular(spark, location):
    return _marts(spark, location).ccsr_condition_singular


def ccsr_condition_wide(spark, location):
    return _marts(spark, location).ccsr_condition_wide


def ccsr_procedure_long(spark, location):
    return _marts(spark, location).ccsr_procedure_long


def ccsr_procedure_wide(spark, location):
    return _marts(spark, location).ccsr_procedure_wide


# -- chronic conditions ---------------------------------------------------------
def cms_chronic_standard(spark, location):
    return _marts(spark, location).cms_chronic_standard


def cms_chronic_hiv(spark, location):
    return _marts(spark, location).cms_chronic_hiv


def cms_chronic_opioid(spark, location):
    return _marts(spark, location).cms_chronic_opioid


def cms_chronic_long(spark, location):
    return _marts(spark, location).cms_chronic_long


def cms_chronic_wide(spark, location):
    return _marts(spark, location).cms_chronic_wide


def condition_history_long(spark, location):
    return _marts(spark, location).condition_history_long


def condition_history_wide(spark, location):
    return _marts(spark, location).condition_history_wide


# -- date profiling ---------------------------------------------------------------
def medical_claim_dates(spark, location):
    return _marts(spark, location).medical_claim_dates


def pharmacy_claim_dates(spark, location):
    return _marts(spark, location).pharmacy_claim_dates


def member_months_count(spark, location):
    return _marts(spark, location).member_months_count


def duplicate_dates(spark, location):
    return _marts(spark, location).duplicate_dates


def date_summary(spark, location):
    return _marts(spark, location).date_summary


def date_issues(spark, location):
    return _marts(spark, location).date_issues


def claims_without_enrollment(spark, location):
    return _marts(spark, location).claims_without_enrollment


# -- data-quality profiling -------------------------------------------------------
def dq_claim_duplicates(spark, location):
    return _marts(spark, location).dq_claim_duplicates


def dq_eligibility_duplicates(spark, location):
    return _marts(spark, location).dq_eligibility_duplicates


def dq_claim_type(spark, location):
    return _marts(spark, location).dq_claim_type


def dq_medical_missing(spark, location):
    return _marts(spark, location).dq_medical_missing


def dq_eligibility_missing(spark, location):
    return _marts(spark, location).dq_eligibility_missing


def dq_pharmacy_missing(spark, location):
    return _marts(spark, location).dq_pharmacy_missing


def dq_medical_invalid(spark, location):
    return _marts(spark, location).dq_medical_invalid


def dq_eligibility_invalid(spark, location):
    return _marts(spark, location).dq_eligibility_invalid


def dq_medical_plausibility(spark, location):
    return _marts(spark, location).dq_medical_plausibility


def dq_eligibility_plausibility(spark, location):
    return _marts(spark, location).dq_eligibility_plausibility


def dq_header_failures(spark, location):
    """Lines of institutional and of professional claims whose headers disagree."""
    return _marts(spark, location).dq_header_failures


def dq_header_details(spark, location):
    return _marts(spark, location).dq_header_details


def dq_denominators(spark, location):
    return _marts(spark, location).dq_denominators


def dq_test_detail(spark, location):
    return _marts(spark, location).dq_test_detail


def dq_test_result(spark, location):
    return _marts(spark, location).dq_test_result


def dq_summary(spark, location):
    return _marts(spark, location).dq_summary


def dq_use_case(spark, location):
    return _marts(spark, location).dq_use_case


# -- output tests, lookups, history, dashboards -----------------------------------
def check_constraints(spark, location):
    """The PMPM mart's declared output tests."""
    from payerlake.operators.constraints import PMPM_RULES, Rule, check_constraints as check

    rules = PMPM_RULES + [
        Rule("pmpm_year_month_not_null", "not_null", ("year_month",)),
        Rule("pmpm_member_months_not_null", "not_null", ("member_months",), severity="warn"),
    ]
    return check(_marts(spark, location).pmpm, rules)


def load_value_sets(spark, location):
    """Terminology rows as typed lookups; value_set is written as its own typed table."""
    from payerlake.plans.staging import Stager
    from payerlake.sources.inputs import table_path
    from payerlake.sources.lookups import load_value_sets as load

    term, vs = load(spark.read.parquet(table_path(location, "terminology")), spark.read.parquet(table_path(location, "value_set")))
    vs.write.mode("overwrite").parquet(Stager(spark).path("value_set"))
    return term


def snapshot_risk(spark, location):
    """Risk-score history after two runs and a repeat of the first run."""
    from datetime import datetime

    from payerlake.plans.staging import Stager
    from payerlake.sources.sinks import snapshot_append

    stage = Stager(spark)
    history = stage.path("patient_risk_scores_history")
    factors_history = stage.path("patient_risk_factors_history")
    out = None
    for run_ts in [datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 1, 1)]:
        m = Marts.read(spark, location, Config(run_ts=run_ts), stage)
        snapshot_append(spark, m.patient_risk_factors, factors_history)
        out = snapshot_append(spark, m.patient_risk_scores, history)
    return out.select(
        "patient_id",
        "raw_risk_score",
        "normalized_risk_score",
        "payment_risk_score",
        "model_version",
        "payment_year",
        "date_calculated",
        "valid_from",
        "valid_to",
    )


# -- reports across marts --------------------------------------------------------
def net_claim_lines(spark, location):
    """One settled row per medical claim line."""
    return _marts(spark, location).net_claim_lines


def claims_completion(spark, location):
    """Estimated and actual final cost per service month, as known at the end of 2023."""
    return _marts(spark, location).claims_completion


def readmission_rates(spark, location):
    """30-day readmission rates per month of discharge and specialty cohort."""
    return _marts(spark, location).readmission_rates


def risk_score_summary(spark, location, payment_years=(2022, 2023)):
    """Mean risk scores per payment year and enrollment segment."""
    years = [_marts(spark, location, Config(payment_year=y)).risk_score_summary for y in payment_years]
    return reduce(DataFrame.unionByName, years)


def inpatient_stay_cost(spark, location):
    """Facility and professional cost of each acute inpatient stay."""
    return _marts(spark, location).inpatient_stay_cost


def patient_summary(spark, location):
    """One row per patient across all marts, for care management."""
    return _marts(spark, location).patient_summary


def correction_impact(spark, location):
    """A headline figure with and without each optional correction."""
    from payerlake.plans.corrections import correction_impact as impact

    return impact(_marts(spark, location))


def approx_distinct_patients_by_category(spark, location):
    from payerlake.operators.dashboards import approx_distinct_patients_by_category as approx

    m = _marts(spark, location)
    return approx(m.mc, m.service_category_grouper)


def _stream_path(location, name):
    """The table's path as a pattern: streams read a plain path only if it is a folder."""
    path = table_path(location, name)
    return f"{path[:-1]}[{path[-1]}]"


def claims_stream_ingest(spark, location):
    """Stream the medical claim table through the de-duplicating ingest."""
    from payerlake.plans.staging import Stager
    from payerlake.streaming.ingest import run_ingest

    return run_ingest(spark, _stream_path(location, "medical_claim"), Stager(spark).path("claims_stream"))


def stream_monthly_spend(spark, location):
    """Stream both claim tables through the running monthly totals."""
    from payerlake.plans.staging import Stager
    from payerlake.streaming.monthly_spend import run_monthly_spend

    return run_monthly_spend(
        spark, _stream_path(location, "medical_claim"), _stream_path(location, "pharmacy_claim"), Stager(spark).path("monthly_spend")
    )


def full_mart_build(spark, location):
    """Build, test and snapshot every mart into a fresh folder; returns the table summary."""
    from payerlake.plans.build import full_mart_build as build
    from payerlake.plans.staging import Stager

    out = Stager(spark).path("marts")
    return build(spark, location, out)


def catalog_mart_build(spark, location):
    """Build every mart from catalog tables into catalog tables; returns the rows of each.

    The folder's tables are registered in a schema of their own first.
    """
    from uuid import uuid4

    from payerlake.plans.build import catalog_mart_build as build
    from payerlake.plans.staging import Stager
    from payerlake.sources.inputs import register_tables

    schema = f"claims_{uuid4().hex[:12]}"
    register_tables(spark, location, schema)
    return build(spark, schema, location=Stager(spark).path("catalog"))
