"""Declared schemas of the three claims inputs and the lookup tables.

Inputs are read with these schemas, never inferred ones: ids and codes are
strings (leading zeros matter), money is decimal(18,2), events are dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DateType()
M = T.DecimalType(18, 2)

N_SLOTS = 25


def _fields(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


MEDICAL_CLAIM_FIELDS = (
    [
        ("claim_id", S),
        ("claim_line_number", I),
        ("claim_type", S),
        ("patient_id", S),
        ("member_id", S),
        ("claim_start_date", D),
        ("claim_end_date", D),
        ("claim_line_start_date", D),
        ("claim_line_end_date", D),
        ("admission_date", D),
        ("discharge_date", D),
        ("admit_source_code", S),
        ("admit_type_code", S),
        ("discharge_disposition_code", S),
        ("place_of_service_code", S),
        ("bill_type_code", S),
        ("ms_drg_code", S),
        ("apr_drg_code", S),
        ("revenue_center_code", S),
        ("service_unit_quantity", I),
        ("hcpcs_code", S),
    ]
    + [(f"hcpcs_modifier_{i}", S) for i in range(1, 6)]
    + [
        ("rendering_npi", S),
        ("billing_npi", S),
        ("facility_npi", S),
        ("paid_date", D),
        ("paid_amount", M),
        ("total_cost_amount", M),
        ("allowed_amount", M),
        ("charge_amount", M),
        ("diagnosis_code_type", S),
    ]
    + [(f"diagnosis_code_{i}", S) for i in range(1, N_SLOTS + 1)]
    + [(f"diagnosis_poa_{i}", S) for i in range(1, N_SLOTS + 1)]
    + [("procedure_code_type", S)]
    + [(f"procedure_code_{i}", S) for i in range(1, N_SLOTS + 1)]
    + [(f"procedure_date_{i}", D) for i in range(1, N_SLOTS + 1)]
    + [("data_source", S)]
)

ELIGIBILITY_FIELDS = [
    ("patient_id", S),
    ("member_id", S),
    ("gender", S),
    ("race", S),
    ("birth_date", D),
    ("death_date", D),
    ("death_flag", I),
    ("enrollment_start_date", D),
    ("enrollment_end_date", D),
    ("payer", S),
    ("payer_type", S),
    ("dual_status_code", S),
    ("medicare_status_code", S),
    ("first_name", S),
    ("last_name", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("zip_code", S),
    ("phone", S),
    ("data_source", S),
]

PHARMACY_CLAIM_FIELDS = [
    ("claim_id", S),
    ("claim_line_number", I),
    ("patient_id", S),
    ("member_id", S),
    ("prescribing_provider_npi", S),
    ("dispensing_provider_npi", S),
    ("dispensing_date", D),
    ("ndc_code", S),
    ("quantity", I),
    ("days_supply", I),
    ("refills", I),
    ("paid_date", D),
    ("paid_amount", M),
    ("allowed_amount", M),
    ("data_source", S),
]

PROVIDER_FIELDS = [
    ("npi", S),
    ("entity_type_code", S),
    ("entity_type_description", S),
    ("primary_taxonomy_code", S),
    ("primary_specialty_description", S),
    ("provider_name", S),
    ("parent_organization_name", S),
    ("practice_address_line_1", S),
    ("practice_address_line_2", S),
    ("practice_city", S),
    ("practice_state", S),
    ("practice_zip_code", S),
    ("last_updated", D),
    ("deactivation_date", D),
    ("deactivation_flag", S),
]

TERMINOLOGY_FIELDS = [("code_set", S), ("code", S), ("description", S), ("severity", S)]

VALUE_SET_FIELDS = [
    ("set_name", S),
    ("code", S),
    ("category", S),
    ("description", S),
    ("extra", S),
    ("payment_year", I),
    ("model_version", S),
]

CCSR_DX_MAP_FIELDS = [
    ("icd_10_cm_code", S),
    ("icd_10_cm_code_description", S),
    ("default_ccsr_category_ip", S),
    ("default_ccsr_category_op", S),
] + [
    pair
    for k in range(1, 7)
    for pair in ((f"ccsr_category_{k}", S), (f"ccsr_category_{k}_description", S))
]

CHRONIC_RULES_FIELDS = [
    ("chronic_condition_type", S),
    ("condition_category", S),
    ("condition", S),
    ("condition_column_name", S),
    ("inclusion_type", S),
    ("code_system", S),
    ("code", S),
    ("additional_logic", S),
]

HCC_FACTORS_FIELDS = [
    ("model_version", S),
    ("factor_type", S),
    ("enrollment_status", S),
    ("medicaid_status", S),
    ("dual_status", S),
    ("orec", S),
    ("institutional_status", S),
    ("plan_segment", S),
    ("gender", S),
    ("age_group", S),
    ("hcc_code", S),
    ("hcc_code_2", S),
    ("payment_hcc_count", S),
    ("payment_year", I),
    ("description", S),
    ("coefficient", T.DecimalType(10, 3)),
]

SCHEMAS: dict[str, T.StructType] = {
    "medical_claim": _fields(MEDICAL_CLAIM_FIELDS),
    "eligibility": _fields(ELIGIBILITY_FIELDS),
    "pharmacy_claim": _fields(PHARMACY_CLAIM_FIELDS),
    "provider": _fields(PROVIDER_FIELDS),
    "terminology": _fields(TERMINOLOGY_FIELDS),
    "value_set": _fields(VALUE_SET_FIELDS),
    "ccsr_dx_map": _fields(CCSR_DX_MAP_FIELDS),
    "chronic_rules": _fields(CHRONIC_RULES_FIELDS),
    "hcc_factors": _fields(HCC_FACTORS_FIELDS),
}

INPUT_TABLES = ("medical_claim", "eligibility", "pharmacy_claim")
LOOKUP_TABLES = ("terminology", "value_set", "ccsr_dx_map", "chronic_rules", "hcc_factors", "provider")

DIAGNOSIS_COLUMNS = [f"diagnosis_code_{i}" for i in range(1, N_SLOTS + 1)]
POA_COLUMNS = [f"diagnosis_poa_{i}" for i in range(1, N_SLOTS + 1)]
PROCEDURE_COLUMNS = [f"procedure_code_{i}" for i in range(1, N_SLOTS + 1)]
PROCEDURE_DATE_COLUMNS = [f"procedure_date_{i}" for i in range(1, N_SLOTS + 1)]
