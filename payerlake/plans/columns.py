"""Columns of tables that also carry helper columns for later steps."""

from __future__ import annotations

from payerlake.operators.encounters import CLAIM_ENCOUNTER_COLUMNS, ENCOUNTER_GROUPER_COLUMNS
from payerlake.operators.pmpm import PREP_COLUMNS

PUBLISHED_COLUMNS = {
    "claim_encounter_data": CLAIM_ENCOUNTER_COLUMNS,
    "encounter_grouper": ENCOUNTER_GROUPER_COLUMNS,
    "pmpm_prep": ["patient_id", "year_month", "member_months", *PREP_COLUMNS],
    "inpatient_claims": [
        "claim_id",
        "patient_id",
        "data_source",
        "start_date",
        "end_date",
        "date_used_as_start_date",
        "date_used_as_end_date",
        "discharge_disposition_code",
        "facility_npi",
        "claim_type",
        "dq_problem",
        "dq_insight",
        "claim_type_not_institutional",
        "start_date_after_end_date",
    ],
    "core_encounter": [
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_start_date",
        "encounter_end_date",
        "discharge_disposition_code",
        "facility_npi",
        "ms_drg_code",
        "ms_drg_description",
        "paid_amount",
        "allowed_amount",
        "charge_amount",
        "total_cost_amount",
        "data_source",
        "apr_drg_code",
        "apr_drg_description",
    ],
    "encounter_attributes": [
        "patient_id",
        "claim_id",
        "encounter_id",
        "encounter_start_date",
        "encounter_end_date",
        "encounter_admit_source_code",
        "encounter_admit_type_code",
        "encounter_discharge_disposition_code",
    ],
    "encounter_augmented": [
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
    ],
    "readmission_summary": [
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        "index_admission_flag",
        "planned_flag",
        "had_readmission_flag",
        "days_to_readmit",
        "readmit_30_flag",
        "unplanned_readmit_30_flag",
        "readmission_encounter_id",
        "readmission_admit_date",
        "readmission_planned_flag",
        "readmission_specialty_cohort",
    ],
}
