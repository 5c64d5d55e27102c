"""Conditions, procedures and their categories on hand-made claims. All rows are made up."""

from __future__ import annotations

from payerlake.config import Config
from payerlake.operators import ccsr, core, readmissions
from payerlake.sources.lookups import Lookups
from tests.builders import d, table

ENCOUNTERS = "claim_id string, patient_id string, encounter_id string"


def _lookups(spark, **rows):
    return Lookups(**{n: table(spark, n, rows.get(n, [])) for n in Lookups.NAMES})


def _claims(spark):
    line = {
        "claim_id": "C1", "patient_id": "P1", "claim_start_date": "2022-01-02", "diagnosis_code_type": "icd-10-cm",
        "diagnosis_code_1": "I10", "diagnosis_poa_1": "Y", "diagnosis_code_3": "e11 ", "data_source": "s",
        "procedure_code_type": "icd-10-pcs", "procedure_code_2": "0DTJ", "procedure_date_2": "2022-01-03",
        "claim_type": "institutional",
    }
    other = {"claim_id": "C2", "patient_id": "P1", "admission_date": "2022-02-01", "claim_start_date": "2022-02-05",
             "diagnosis_code_1": "I10", "diagnosis_code_type": "icd-10-cm", "procedure_code_type": "icd-10-pcs",
             "procedure_code_1": "0DTJ", "claim_type": "professional"}
    return table(spark, "medical_claim", [line, line | {"claim_line_number": 2}, other])


def test_equal_diagnoses_of_a_claim_give_one_condition(spark):
    encounters = spark.createDataFrame([("C1", "P1", "E1")], ENCOUNTERS)
    names = spark.createDataFrame([("I10", "Hypertension"), ("E11", "Diabetes")], "code string, description string")
    poa = spark.createDataFrame([("Y", "Yes")], "present_on_admit_code string, present_on_admit_description string")
    got = core.core_condition(_claims(spark), encounters, names, poa).collect()
    assert {
        (r.encounter_id, r.claim_id, r.condition_date, r.code, r.description, r.diagnosis_rank, r.present_on_admit_description)
        for r in got
    } == {
        ("E1", "C1", d("2022-01-02"), "I10", "Hypertension", 1, "Yes"),
        ("E1", "C1", d("2022-01-02"), "e11 ", None, 3, None),  # codes are compared as written
        (None, "C2", d("2022-02-01"), "I10", "Hypertension", 1, None),
    }
    assert len(got) == 3 and {r.condition_type for r in got} == {"discharge_diagnosis"}


def test_equal_procedures_of_a_claim_give_one_row(spark):
    encounters = spark.createDataFrame([("C1", "P1", "E1")], ENCOUNTERS)
    names = spark.createDataFrame([("0DTJ", "Appendectomy")], "code string, description string")
    got = core.core_procedure(_claims(spark), encounters, names).collect()
    assert sorted((r.claim_id, r.encounter_id, r.procedure_date, r.description) for r in got) == [
        ("C1", "E1", d("2022-01-03"), "Appendectomy"), ("C2", None, None, "Appendectomy"),
    ]


def test_readmissions_read_only_claims_of_stays(spark):
    claims = _claims(spark)
    encounters = spark.createDataFrame([("C1", "P1", "E1"), ("C2", "P1", None)], ENCOUNTERS)
    labelled = spark.createDataFrame(
        [("C1", "institutional", "acute inpatient"), ("C2", "professional", "acute inpatient")],
        "claim_id string, claim_type string, encounter_type string",
    )
    diagnoses = readmissions.readmit_diagnoses(claims, labelled, encounters).collect()
    assert {tuple(r) for r in diagnoses} == {("E1", "I10", 1), ("E1", "e11 ", 3)}
    lookups = _lookups(
        spark,
        terminology=[{"code_set": "icd_10_pcs", "code": "0DTJ"}],
        value_set=[{"set_name": "ccs_pr", "code": "0DTJ", "category": "80"}],
    )
    procedures = readmissions.readmit_procedure_ccs(claims, encounters, lookups).collect()
    assert [tuple(r) for r in procedures] == [("E1", "0DTJ", 1, "80")]


def test_wide_categories_tell_primary_from_secondary(spark):
    keys = ("E1", "C1", "P1")
    conditions = spark.createDataFrame(
        [(*keys, "A", 1), (*keys, "B", 1), (*keys, "B", 2), (*keys, "C", 4), (*keys, "X", 1), ("E2", "C2", "P1", "?", 1)],
        "encounter_id string, claim_id string, patient_id string, code string, diagnosis_rank int",
    )
    categories = spark.createDataFrame(
        [("A", "CIR001"), ("B", "CIR002"), ("C", "CIR003"), ("X", "XXX000"), ("Z", "CIR009")],
        "code string, ccsr_category string",
    )
    got = {r.encounter_id: r.asDict() for r in ccsr.ccsr_condition_wide(conditions, categories, Config()).collect()}
    names = ["CIR001", "CIR002", "CIR003", "CIR009", "XXX000"]
    assert [got["E1"][f"dxccsr_{n}"] for n in names] == [1, 2, 3, 0, -99]
    assert [got["E2"][f"dxccsr_{n}"] for n in names] == [0] * 5  # a code without category keeps its claim
