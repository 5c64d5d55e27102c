"""The mart graph: every output as a lazily built, shared DataFrame.

``Marts`` binds the three inputs, the lookups and the run parameters, and
exposes each mart table as a cached property. Tables that several marts read
(the grouper, encounter data, core tables) are written to the staging folder when
first asked for, once per ``Marts`` object; all others only compose DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payerlake.config import Config
from payerlake.functions.sieve import rows_of_keys
from payerlake.operators import ccsr
from payerlake.operators import chronic as ch
from payerlake.operators import core as co
from payerlake.operators import data_quality as dq
from payerlake.operators import date_profiling as dp
from payerlake.operators import encounters as en
from payerlake.operators import hcc
from payerlake.operators import member_months as mm
from payerlake.operators import payments as pay
from payerlake.operators import pmpm as pm
from payerlake.operators import readmissions as ra
from payerlake.operators import reports
from payerlake.operators import service_categories as sc
from payerlake.plans.columns import PUBLISHED_COLUMNS
from payerlake.plans.staging import Stager
from payerlake.sources.inputs import ClaimsInputs, read_catalog_inputs, read_inputs
from payerlake.sources.lookups import Lookups


class Marts:
    def __init__(
        self, inputs: ClaimsInputs, lookups: Lookups, cfg: Config | None = None, stager: Stager | None = None
    ):
        self.inputs = inputs
        self.lk = lookups
        self.cfg = cfg or Config()
        self.stage = stager or Stager(inputs.medical_claim.sparkSession)

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, cfg: Config | None = None, stager: Stager | None = None
    ) -> "Marts":
        """Marts over the inputs and lookups stored as Parquet tables in ``location``."""
        return cls(read_inputs(spark, location), Lookups.read(spark, location), cfg, stager)

    @classmethod
    def read_catalog(
        cls, spark: SparkSession, schema: str, cfg: Config | None = None, stager: Stager | None = None
    ) -> "Marts":
        """Marts over the inputs and lookups found by name in a schema of the catalog."""
        return cls(read_catalog_inputs(spark, schema), Lookups.read_catalog(spark, schema), cfg, stager)

    def published(self, table: str) -> DataFrame:
        """Table ``table`` with the columns that users see, without those only later steps need."""
        return getattr(self, table).select(*PUBLISHED_COLUMNS.get(table, ["*"]))

    @property
    def mc(self) -> DataFrame:
        return self.inputs.medical_claim

    @property
    def elig(self) -> DataFrame:
        return self.inputs.eligibility

    @property
    def rx(self) -> DataFrame:
        return self.inputs.pharmacy_claim

    def corrects(self, name: str) -> bool:
        return name in self.cfg.corrections

    # -- service categories -------------------------------------------------
    @cached_property
    def professional_service_labels(self) -> DataFrame:
        return sc.professional_service_labels(self.mc)

    @cached_property
    def institutional_service_labels(self) -> DataFrame:
        return sc.institutional_service_labels(self.mc, self.lk.codes("ms_drg"), self.lk.codes("apr_drg"))

    @cached_property
    def service_category_grouper(self) -> DataFrame:
        return self.stage(
            "service_category_grouper",
            sc.service_category_grouper(self.mc, self.lk.codes("ms_drg"), self.lk.codes("apr_drg")),
        )

    @cached_property
    def line_labels(self) -> DataFrame:
        """The service labels that spend and encounters join to claim lines."""
        labels = self.service_category_grouper
        return sc.first_label(labels) if self.corrects("service labels") else labels

    @cached_property
    def service_input_tests(self) -> DataFrame:
        return sc.service_input_tests(self.mc)

    @cached_property
    def service_input_results(self) -> DataFrame:
        return sc.service_input_results(self.service_input_tests)

    @cached_property
    def multi_category_claims(self) -> DataFrame:
        return sc.multi_category_claims(self.institutional_service_labels)

    @cached_property
    def multi_category_lines(self) -> DataFrame:
        return sc.multi_category_lines(self.professional_service_labels)

    # -- member months and PMPM ----------------------------------------------
    @cached_property
    def member_months(self) -> DataFrame:
        return mm.member_months(self.elig, self.cfg.calendar_years)

    @cached_property
    def patient_spend(self) -> DataFrame:
        return pm.patient_spend(self.mc, self.rx, self.line_labels)

    @cached_property
    def spend_pivot_level_1(self) -> DataFrame:
        return pm.spend_pivot_level_1(self.patient_spend)

    @cached_property
    def spend_pivot_level_2(self) -> DataFrame:
        return pm.spend_pivot_level_2(self.patient_spend)

    @cached_property
    def pmpm_prep(self) -> DataFrame:
        return pm.pmpm_prep(self.member_months, self.patient_spend, self.corrects("member months"))

    @cached_property
    def pmpm(self) -> DataFrame:
        return pm.pmpm(self.pmpm_prep)

    # -- encounters ----------------------------------------------------------
    @cached_property
    def acute_claim_ids(self) -> DataFrame:
        return self.stage(
            "acute_claim_ids", en.acute_claim_ids(self.mc, self.lk.codes("ms_drg"), self.lk.codes("apr_drg"))
        )

    @cached_property
    def inpatient_slots(self) -> DataFrame:
        """Whole lines of acute inpatient claims; each reader takes the diagnosis or procedure columns it needs."""
        return rows_of_keys(self.mc, self.acute_claim_ids, "claim_id")

    @cached_property
    def inpatient_lines(self) -> DataFrame:
        """Lines of acute inpatient claims without their codes by slot, which most tables about encounters read."""
        return self.stage(
            "inpatient_lines", self.inpatient_slots.select(*co.MEDICAL_CLAIM_CORE_COLUMNS, "data_source")
        )

    @cached_property
    def inpatient_claims(self) -> DataFrame:
        return self.stage(
            "inpatient_claims",
            en.inpatient_claims(self.inpatient_lines, self.lk.codes("ms_drg"), self.lk.codes("apr_drg")),
        )

    @cached_property
    def stitch_encounters(self) -> DataFrame:
        return self.stage("stitch_encounters", en.stitch_encounters(self.inpatient_claims))

    @cached_property
    def encounter_dates(self) -> DataFrame:
        return en.encounter_dates(self.stitch_encounters, self.inpatient_claims)

    @cached_property
    def attach_professional_claims(self) -> DataFrame:
        return self.stage(
            "attach_professional_claims", en.attach_professional_claims(self.mc, self.encounter_dates)
        )

    @cached_property
    def claim_encounter_crosswalk(self) -> DataFrame:
        return en.claim_encounter_crosswalk(self.stitch_encounters, self.attach_professional_claims)

    @cached_property
    def encounter_attributes(self) -> DataFrame:
        return en.encounter_attributes(self.inpatient_claims, self.encounter_dates, self.claim_encounter_crosswalk)

    @cached_property
    def claim_encounter_data(self) -> DataFrame:
        return self.stage(
            "claim_encounter_data",
            en.claim_encounter_data(self.encounter_attributes, self.attach_professional_claims),
        )

    @cached_property
    def encounter_grouper(self) -> DataFrame:
        return en.encounter_grouper(self.mc, self.claim_encounter_data, self.line_labels)

    @cached_property
    def inpatient_grouper(self) -> DataFrame:
        """The encounter grouper's rows of acute inpatient claims, without those of all other claims."""
        labels = sc.service_category_grouper(self.inpatient_lines, self.lk.codes("ms_drg"), self.lk.codes("apr_drg"))
        if self.corrects("service labels"):
            labels = sc.first_label(labels)
        return self.stage(
            "inpatient_grouper", en.encounter_grouper(self.inpatient_lines, self.claim_encounter_data, labels)
        )

    @cached_property
    def encounter_quality_summary(self) -> DataFrame:
        return en.encounter_quality_summary(self.inpatient_claims)

    # -- core ----------------------------------------------------------------
    @cached_property
    def core_eligibility(self) -> DataFrame:
        return co.core_eligibility(self.elig)

    @cached_property
    def core_patient(self) -> DataFrame:
        return co.core_patient(self.elig)

    @cached_property
    def core_pharmacy_claim(self) -> DataFrame:
        return co.core_pharmacy_claim(self.rx)

    @cached_property
    def core_medical_claim(self) -> DataFrame:
        return co.core_medical_claim(self.mc, self.encounter_grouper)

    @cached_property
    def inpatient_core_claims(self) -> DataFrame:
        """The core medical claim rows of acute inpatient claims."""
        return co.core_medical_claim(self.inpatient_lines, self.inpatient_grouper)

    def _conditions(self, lines: DataFrame) -> DataFrame:
        return co.core_condition(
            lines,
            self.claim_encounter_data,
            self.lk.code_descriptions("icd_10_cm", "code", "description"),
            self.lk.code_descriptions("present_on_admission", "present_on_admit_code", "present_on_admit_description"),
        )

    def _procedures(self, lines: DataFrame) -> DataFrame:
        return co.core_procedure(
            lines, self.claim_encounter_data, self.lk.code_descriptions("icd_10_pcs", "code", "description")
        )

    @cached_property
    def core_condition(self) -> DataFrame:
        return self.stage("core_condition", self._conditions(self.mc))

    @cached_property
    def core_procedure(self) -> DataFrame:
        return self.stage("core_procedure", self._procedures(self.mc))

    @cached_property
    def inpatient_conditions(self) -> DataFrame:
        """The core conditions of acute inpatient claims, which hold all those of encounters."""
        if "core_condition" in vars(self):  # built already: its rows are read, not made again
            rows = rows_of_keys(self.core_condition, self.acute_claim_ids, "claim_id")
        else:
            rows = self._conditions(self.inpatient_slots)
        return self.stage("inpatient_conditions", rows)

    @cached_property
    def inpatient_procedures(self) -> DataFrame:
        """The core procedures of acute inpatient claims, which hold all those of encounters."""
        if "core_procedure" in vars(self):
            rows = rows_of_keys(self.core_procedure, self.acute_claim_ids, "claim_id")
        else:
            rows = self._procedures(self.inpatient_slots)
        return self.stage("inpatient_procedures", rows)

    @cached_property
    def core_encounter(self) -> DataFrame:
        names = {
            "admit_source_code": ("admit_source", "admit_source_description"),
            "admit_type_code": ("admit_type", "admit_type_description"),
            "discharge_disposition_code": ("discharge_disposition", "discharge_disposition_description"),
            "ms_drg_code": ("ms_drg", "ms_drg_description"),
            "apr_drg_code": ("apr_drg", "apr_drg_description"),
        }
        descriptions = {c: self.lk.code_descriptions(s, c, d) for c, (s, d) in names.items()}
        encounters = co.core_encounter(self.inpatient_core_claims, self.inpatient_grouper, descriptions)
        if self.corrects("stay cost"):
            encounters = co.add_professional_cost(
                encounters, self.mc, self.stitch_encounters, self.attach_professional_claims
            )
        return self.stage("core_encounter", encounters)

    @cached_property
    def core_provider(self) -> DataFrame:
        return co.core_provider(self.mc, self.lk.provider_directory, self.corrects("providers"))

    # -- readmissions --------------------------------------------------------
    @cached_property
    def readmit_encounters(self) -> DataFrame:
        return self.stage("readmit_encounters", ra.readmit_encounters(self.core_encounter))

    @cached_property
    def readmit_diagnoses(self) -> DataFrame:
        return ra.readmit_diagnoses(self.inpatient_slots, self.inpatient_core_claims, self.claim_encounter_data)

    @cached_property
    def readmit_diagnosis_ccs(self) -> DataFrame:
        return self.stage(
            "readmit_diagnosis_ccs",
            ra.readmit_diagnosis_ccs(self.readmit_encounters, self.readmit_diagnoses, self.lk),
        )

    @cached_property
    def readmit_procedure_ccs(self) -> DataFrame:
        return self.stage(
            "readmit_procedure_ccs", ra.readmit_procedure_ccs(self.inpatient_slots, self.claim_encounter_data, self.lk)
        )

    @cached_property
    def encounter_overlaps(self) -> DataFrame:
        return ra.encounter_overlaps(self.readmit_encounters)

    @cached_property
    def readmit_data_quality(self) -> DataFrame:
        return ra.readmit_data_quality(self.readmit_encounters, self.readmit_diagnosis_ccs, self.lk)

    @cached_property
    def index_admissions(self) -> DataFrame:
        return ra.index_admissions(self.readmit_encounters, self.readmit_diagnosis_ccs, self.lk)

    @cached_property
    def planned_encounters(self) -> DataFrame:
        return ra.planned_encounters(self.readmit_diagnosis_ccs, self.readmit_procedure_ccs, self.lk)

    @cached_property
    def specialty_cohort(self) -> DataFrame:
        return ra.specialty_cohort(
            self.readmit_encounters, self.readmit_diagnosis_ccs, self.readmit_procedure_ccs, self.lk
        )

    @cached_property
    def encounter_augmented(self) -> DataFrame:
        return self.stage(
            "encounter_augmented",
            ra.encounter_augmented(
                self.readmit_encounters,
                self.readmit_data_quality,
                self.index_admissions,
                self.planned_encounters,
                self.specialty_cohort,
            ),
        )

    @cached_property
    def readmission_summary(self) -> DataFrame:
        return ra.readmission_summary(self.encounter_augmented)

    @cached_property
    def readmission_crude(self) -> DataFrame:
        return ra.readmission_crude(self.readmit_encounters, self.corrects("crude readmissions"))

    # -- CMS-HCC risk scores -------------------------------------------------
    @cached_property
    def hcc_members(self) -> DataFrame:
        return self.stage("hcc_members", hcc.hcc_members(self.elig, self.cfg))

    @cached_property
    def hcc_eligible_conditions(self) -> DataFrame:
        return hcc.hcc_eligible_conditions(self.mc, self.lk, self.cfg)

    @cached_property
    def hcc_mapping(self) -> DataFrame:
        return hcc.hcc_mapping(self.hcc_eligible_conditions, self.lk, self.cfg)

    @cached_property
    def hcc_hierarchy(self) -> DataFrame:
        return self.stage("hcc_hierarchy", hcc.hcc_hierarchy(self.hcc_mapping, self.lk, self.cfg))

    @cached_property
    def hcc_demographic_factors(self) -> DataFrame:
        return self.stage(
            "hcc_demographic_factors", hcc.hcc_demographic_factors(self.hcc_members, self.lk, self.cfg)
        )

    @cached_property
    def hcc_disease_factors(self) -> DataFrame:
        return hcc.hcc_disease_factors(self.hcc_hierarchy, self.hcc_demographic_factors, self.lk, self.cfg)

    @cached_property
    def hcc_enrollment_interactions(self) -> DataFrame:
        return hcc.hcc_enrollment_interactions(self.hcc_demographic_factors, self.lk, self.cfg)

    @cached_property
    def hcc_disabled_interactions(self) -> DataFrame:
        return hcc.hcc_disabled_interactions(self.hcc_hierarchy, self.hcc_demographic_factors, self.lk, self.cfg)

    @cached_property
    def hcc_disease_interactions(self) -> DataFrame:
        return hcc.hcc_disease_interactions(self.hcc_hierarchy, self.hcc_demographic_factors, self.lk, self.cfg)

    @cached_property
    def hcc_count_factors(self) -> DataFrame:
        return hcc.hcc_count_factors(self.hcc_hierarchy, self.hcc_demographic_factors, self.lk, self.cfg)

    @cached_property
    def patient_risk_factors(self) -> DataFrame:
        return self.stage(
            "patient_risk_factors",
            hcc.patient_risk_factors(
                self.hcc_demographic_factors,
                self.hcc_disease_factors,
                self.hcc_enrollment_interactions,
                self.hcc_disabled_interactions,
                self.hcc_disease_interactions,
                self.hcc_count_factors,
                self.cfg,
            ),
        )

    @cached_property
    def patient_risk_scores(self) -> DataFrame:
        return hcc.patient_risk_scores(self.patient_risk_factors, self.lk, self.cfg)

    # -- CCSR ----------------------------------------------------------------
    @cached_property
    def ccsr_diagnosis_map(self) -> DataFrame:
        return ccsr.ccsr_diagnosis_map(self.lk.ccsr_dx_map, self.cfg)

    @cached_property
    def ccsr_procedure_map(self) -> DataFrame:
        return ccsr.ccsr_procedure_map(self.lk, self.cfg)

    @cached_property
    def ccsr_condition_long(self) -> DataFrame:
        return self.stage(
            "ccsr_condition_long",
            ccsr.ccsr_condition_long(self.core_condition, self.ccsr_diagnosis_map, self.lk, self.cfg),
        )

    @cached_property
    def ccsr_condition_singular(self) -> DataFrame:
        return ccsr.ccsr_condition_singular(self.ccsr_condition_long, self.cfg)

    @cached_property
    def ccsr_condition_wide(self) -> DataFrame:
        return ccsr.ccsr_condition_wide(self.core_condition, self.ccsr_diagnosis_map, self.cfg)

    @cached_property
    def ccsr_procedure_long(self) -> DataFrame:
        return ccsr.ccsr_procedure_long(self.core_procedure, self.lk, self.cfg)

    @cached_property
    def ccsr_procedure_wide(self) -> DataFrame:
        return ccsr.ccsr_procedure_wide(self.ccsr_procedure_long, self.lk, self.cfg)

    # -- chronic conditions --------------------------------------------------
    @cached_property
    def cms_chronic_standard(self) -> DataFrame:
        return self.stage(
            "cms_chronic_standard",
            ch.cms_chronic_standard(self.core_encounter, self.inpatient_conditions, self.inpatient_procedures, self.lk),
        )

    @cached_property
    def cms_chronic_hiv(self) -> DataFrame:
        return ch.cms_chronic_hiv(self.core_encounter, self.inpatient_conditions, self.lk)

    @cached_property
    def cms_chronic_opioid(self) -> DataFrame:
        return ch.cms_chronic_opioid(
            self.core_encounter,
            self.inpatient_conditions,
            self.inpatient_procedures,
            self.core_pharmacy_claim,
            self.cms_chronic_standard,
            self.lk,
        )

    @cached_property
    def cms_chronic_long(self) -> DataFrame:
        return self.stage(
            "cms_chronic_long",
            ch.cms_chronic_long(self.cms_chronic_standard, self.cms_chronic_hiv, self.cms_chronic_opioid),
        )

    @cached_property
    def cms_chronic_wide(self) -> DataFrame:
        return ch.cms_chronic_wide(self.core_patient, self.cms_chronic_long, self.lk)

    @cached_property
    def condition_history_long(self) -> DataFrame:
        return ch.condition_history_long(self.core_condition, self.lk)

    @cached_property
    def condition_history_wide(self) -> DataFrame:
        return ch.condition_history_wide(self.core_patient, self.condition_history_long, self.lk)

    # -- date profiling ------------------------------------------------------
    @cached_property
    def medical_claim_dates(self) -> DataFrame:
        return dp.medical_claim_dates(self.mc)

    @cached_property
    def pharmacy_claim_dates(self) -> DataFrame:
        return dp.pharmacy_claim_dates(self.rx)

    @cached_property
    def member_months_count(self) -> DataFrame:
        return dp.member_months_count(self.member_months)

    @cached_property
    def duplicate_dates(self) -> DataFrame:
        return dp.duplicate_dates(self.mc, self.rx)

    @cached_property
    def date_summary(self) -> DataFrame:
        return dp.date_summary(
            self.medical_claim_dates, self.pharmacy_claim_dates, self.member_months_count, self.duplicate_dates
        )

    @cached_property
    def date_issues(self) -> DataFrame:
        return dp.date_issues(self.mc, self.elig)

    @cached_property
    def claims_without_enrollment(self) -> DataFrame:
        return dp.claims_without_enrollment(self.mc, self.rx, self.elig)

    # -- data-quality profiling ----------------------------------------------
    @cached_property
    def dq_claim_duplicates(self) -> DataFrame:
        return dq.dq_claim_duplicates(self.mc, self.rx)

    @cached_property
    def dq_eligibility_duplicates(self) -> DataFrame:
        return dq.dq_eligibility_duplicates(self.elig)

    @cached_property
    def dq_claim_type(self) -> DataFrame:
        return dq.dq_claim_type(self.mc)

    @cached_property
    def dq_medical_missing(self) -> DataFrame:
        return dq.dq_medical_missing(self.mc)

    @cached_property
    def dq_eligibility_missing(self) -> DataFrame:
        return dq.dq_eligibility_missing(self.elig)

    @cached_property
    def dq_pharmacy_missing(self) -> DataFrame:
        return dq.dq_pharmacy_missing(self.rx)

    @cached_property
    def dq_medical_invalid(self) -> DataFrame:
        return dq.dq_medical_invalid(self.mc, self.lk)

    @cached_property
    def dq_eligibility_invalid(self) -> DataFrame:
        return dq.dq_eligibility_invalid(self.elig, self.lk)

    @cached_property
    def dq_medical_plausibility(self) -> DataFrame:
        return dq.dq_medical_plausibility(self.mc)

    @cached_property
    def dq_eligibility_plausibility(self) -> DataFrame:
        return dq.dq_eligibility_plausibility(self.elig, self.corrects("birth after death"))

    @cached_property
    def claim_checks(self) -> DataFrame:
        """What each medical claim fails; the tables that join all checks share it."""
        return self.stage("claim_checks", dq.claim_checks(self.mc))

    @cached_property
    def dq_header_failures(self) -> DataFrame:
        return dq.dq_header_failures(self.mc, self.claim_checks)

    @cached_property
    def dq_header_details(self) -> DataFrame:
        return dq.dq_header_details(self.dq_header_failures)

    @cached_property
    def dq_denominators(self) -> DataFrame:
        return dq.dq_denominators(dq.claim_checks(self.mc), self.elig)

    @cached_property
    def dq_checks(self) -> list[DataFrame]:
        """Failure rows of all checks; only their union (the detail table) is staged."""
        return [
            dq.claim_failures(self.claim_checks),
            self.dq_header_details,
            self.dq_medical_invalid.drop("filled_row_count"),
            dq.pharmacy_duplicates(self.rx),
            self.dq_pharmacy_missing,
            self.dq_eligibility_duplicates,
            self.dq_eligibility_missing,
            self.dq_eligibility_invalid.drop("invalid_value"),
            self.dq_eligibility_plausibility,
        ]

    @cached_property
    def dq_test_detail(self) -> DataFrame:
        return self.stage("dq_test_detail", dq.dq_test_detail(self.dq_checks))

    @cached_property
    def dq_test_result(self) -> DataFrame:
        return dq.dq_test_result(self.dq_test_detail, dq.dq_denominators(self.claim_checks, self.elig), self.rx)

    @cached_property
    def dq_summary(self) -> DataFrame:
        return dq.dq_summary(self.dq_test_detail)

    @cached_property
    def dq_use_case(self) -> DataFrame:
        return dq.dq_use_case(self.dq_test_detail, self.claim_checks, self.rx, self.elig)

    # -- reports across marts ------------------------------------------------
    @cached_property
    def net_claim_lines(self) -> DataFrame:
        return pay.net_claim_lines(self.mc)

    @cached_property
    def claims_completion(self) -> DataFrame:
        return pay.claims_completion(self.mc, self.rx)

    @cached_property
    def readmission_rates(self) -> DataFrame:
        return reports.readmission_rates(self.readmission_summary)

    @cached_property
    def risk_score_summary(self) -> DataFrame:
        return reports.risk_score_summary(self.patient_risk_scores, self.hcc_members)

    @cached_property
    def inpatient_stay_cost(self) -> DataFrame:
        return reports.inpatient_stay_cost(
            self.mc, self.encounter_dates, self.stitch_encounters, self.attach_professional_claims
        )

    @cached_property
    def patient_summary(self) -> DataFrame:
        return reports.patient_summary(
            self.core_patient,
            self.member_months,
            self.mc,
            self.rx,
            self.encounter_dates,
            self.service_category_grouper,
            self.readmission_summary,
            self.cms_chronic_long,
            self.patient_risk_scores,
        )
