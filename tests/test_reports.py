"""Settled lines, completed months, stay costs and patient reports on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from builders import d, table
from payerlake.config import Config
from payerlake.operators import data_quality, hcc, payments, readmissions, reports
from test_marts_cases import _lookups


def test_reversed_line_nets_to_zero_and_repeats_count_once(spark):
    line = {"claim_id": "C", "claim_line_number": 1, "patient_id": "P", "paid_amount": "80.00", "paid_date": "2022-02-01"}
    alone = {"claim_line_number": 1, "patient_id": "P", "paid_amount": "5.00"}
    rows = [line, line, line | {"paid_amount": "-80.00", "paid_date": "2022-03-01"}, alone, alone, alone | {"paid_amount": "6.00"},
            {"claim_id": "D", "claim_line_number": 1, "patient_id": "P", "hcpcs_modifier_1": "X"},
            {"claim_id": "D", "claim_line_number": 1, "patient_id": "P", "hcpcs_modifier_2": "X"}]
    got = sorted((r.claim_id or "", r.versions, r.paid_amount, r.reversed, r.last_paid_date) for r in payments.net_claim_lines(table(spark, "medical_claim", rows)).collect())
    assert got == [
        ("", 1, Decimal("5.00"), False, None),
        ("", 1, Decimal("6.00"), False, None),
        ("C", 2, Decimal("0.00"), True, d("2022-03-01")),
        ("D", 2, None, False, None),
    ]


def test_completion_projects_young_months(spark):
    def paid(service, known, amount):
        return {"claim_start_date": service, "paid_date": known, "paid_amount": amount}

    rows = [paid("2023-10-05", "2023-10-20", "100"), paid("2023-10-09", "2023-11-02", "50"), paid("2023-11-01", "2023-11-30", "200"),
            paid("2023-11-01", "2023-12-01", "100"), paid("2023-12-01", "2023-01-01", "40"), paid("2023-12-01", "2024-02-01", "30"),
            paid("2024-01-01", "2024-01-01", "9"), paid(None, "2024-01-01", "9")]
    got = payments.claims_completion(table(spark, "medical_claim", rows), table(spark, "pharmacy_claim", [])).collect()
    by_month = {r.service_month: (r.paid_to_date, r.development_factor, r.estimated_total, r.actual_total) for r in got}
    assert by_month == {
        "202310": (150, 1.0, 150.0, 150),
        "202311": (300, 1.0, 300.0, 300),
        "202312": (40, pytest.approx(1.5), pytest.approx(60.0), 70),
    }


def test_overlap_flags_equal_pairs(spark):
    rng, rows = random.Random(5), []
    for k in range(300):
        start = date(2022, 1, 1) + timedelta(rng.randrange(200))
        rows.append((f"E{k}", f"P{k % 40}", start, start + timedelta(rng.randrange(-3, 12))))
    rows += [("open", "Q", date(2022, 1, 1), date(9999, 12, 31)), ("inside", "Q", date(2023, 1, 1), date(2023, 1, 1)),
             ("single", "R", date(2022, 1, 1), date(9999, 12, 31)), ("undated", "Q", None, date(2022, 1, 2)), ("nobody", None, date(2022, 1, 1), date(2022, 1, 1))]
    expected = {
        x[0] for x in rows for y in rows
        if x[0] != y[0] and x[1] == y[1] is not None and None not in (*x, *y)
        and (any(x[2] <= day <= x[3] for day in y[2:]) or any(y[2] <= day <= y[3] for day in x[2:]))
    }
    frame = spark.createDataFrame(rows, "encounter_id string, patient_id string, admit_date date, discharge_date date")
    assert {r.encounter_id for r in readmissions.overlapping_encounters(frame).collect()} == expected
    assert {"open", "inside"} <= expected and "single" not in expected


def test_stay_cost_counts_each_line_once(spark):
    mc = table(spark, "medical_claim", [{"patient_id": "P", "claim_id": c, "paid_amount": a, "allowed_amount": a} for c, a in
                                        [("F", "10"), ("F", "10"), ("A", "5"), ("B", "7")]])
    stays = spark.createDataFrame([("P", "F", d("2022-01-01"), d("2022-01-03")), ("P", "Z", None, None)],
                                  "patient_id string, encounter_id string, encounter_start_date date, encounter_end_date date")
    stitched = spark.createDataFrame([("P", "F", "F")], "patient_id string, claim_id string, encounter_id string")
    professional = spark.createDataFrame([("P", "A", "F", 1), ("P", "B", None, 2), ("P", "F", "F", 1)],
                                         "patient_id string, claim_id string, encounter_id string, encounter_count int")
    got = {r.encounter_id: tuple(r)[4:] for r in reports.inpatient_stay_cost(mc, stays, stitched, professional).collect()}
    assert got == {"F": (1, 1, 20, 5, 25, 25), "Z": (0, 0, 0, 0, 0, 0)}


def test_readmission_rates(spark):
    rows = [(d("2022-01-31"), "Medicine", 1, 1, 1), (d("2022-01-02"), "Medicine", 1, 1, 0), (d("2022-01-03"), "Medicine", 1, 0, 0),
            (d("2022-01-04"), "Medicine", 1, 0, 0), (d("2022-01-05"), "Medicine", 0, 1, 1)]
    frame = spark.createDataFrame(rows, "discharge_date date, specialty_cohort string, index_admission_flag int, readmit_30_flag int, unplanned_readmit_30_flag int")
    assert [tuple(r) for r in reports.readmission_rates(frame).collect()] == [("202201", "Medicine", 4, 2, 1, 0.5, 0.25)]


def test_latest_span_prefers_open_ends_then_later_starts(spark):
    span = {"patient_id": "P", "gender": "male", "enrollment_start_date": "2020-01-01"}
    rows = [span | {"enrollment_end_date": "9999-12-31", "medicare_status_code": "10"}, span | {"medicare_status_code": "20"},
            span | {"enrollment_start_date": "2019-01-01", "medicare_status_code": "31"}]
    got = hcc.hcc_members(table(spark, "eligibility", rows), Config()).collect()
    assert [r.orec for r in got] == ["Disabled"]


def test_eligible_conditions_keep_the_collection_year(spark):
    claim = {"patient_id": "P", "claim_type": "institutional", "bill_type_code": "111", "diagnosis_code_type": "icd-10-cm"}
    rows = [claim | {"claim_id": "A", "claim_end_date": "2022-12-31", "diagnosis_code_1": "E11", "diagnosis_code_25": "I10"},
            claim | {"claim_id": "B", "claim_end_date": "2023-01-01", "diagnosis_code_1": "J44"},
            claim | {"claim_id": "C", "claim_end_date": "2022-05-01", "claim_type": "professional", "diagnosis_code_1": "N18"}]
    frame = hcc.hcc_eligible_conditions(table(spark, "medical_claim", rows), _lookups(spark, [], []), Config())
    assert {r.condition_code for r in frame.collect()} == {"E11", "I10"}


def test_headers_that_differ_only_in_the_place_of_a_null(spark):
    line = {"claim_type": "institutional", "patient_id": "P"}
    rows = [line | {"claim_id": "A", "diagnosis_code_1": "E11"}, line | {"claim_id": "A", "diagnosis_code_2": "E11"}, line | {"claim_id": "B"}, line | {"claim_id": "B"}]
    mc = table(spark, "medical_claim", rows)
    got = data_quality.dq_header_failures(mc, data_quality.claim_checks(mc)).collect()
    assert [r.claim_id for r in got] == ["A", "A"]


def test_patient_summary_keeps_patients_of_any_input(spark):
    mc = table(spark, "medical_claim", [{"patient_id": "M", "claim_id": "1", "claim_line_number": n, "claim_type": "professional", "claim_start_date": "2022-01-01", "paid_amount": "3"} for n in (1, 1, 2)])
    rx = table(spark, "pharmacy_claim", [{"patient_id": "X", "paid_amount": "2"}, {"paid_amount": "9"}])

    def rows(values, schema):
        return spark.createDataFrame(values, schema)

    got = reports.patient_summary(
        rows([("E", "female", d("1950-01-01"))], "patient_id string, gender string, birth_date date"),
        rows([("E", "202201"), ("E", "202201"), ("E", "202202")], "patient_id string, year_month string"),
        mc, rx,
        rows([("M", "1")], "patient_id string, encounter_id string"),
        rows([("1", 1, "professional", "Emergency Department")], "claim_id string, claim_line_number int, claim_type string, service_category_2 string"),
        rows([("M", 1, 1), ("M", 0, 1)], "patient_id string, index_admission_flag int, readmit_30_flag int"),
        rows([("M", "Asthma"), ("M", "Asthma")], "patient_id string, condition string"),
        rows([("E", Decimal("1.5"))], "patient_id string, payment_risk_score decimal(28,6)"),
    )
    assert {r.patient_id: tuple(r)[1:] for r in got.collect()} == {
        "E": ("female", d("1950-01-01"), 2, 0, 0, 0, 0, 0, 0, Decimal("1.5")),
        "M": (None, None, 0, 9, 0, 1, 1, 1, 1, None),
        "X": (None, None, 0, 0, 2, 0, 0, 0, 0, None),
    }


def test_risk_summary_counts_a_patient_in_each_segment(spark):
    scores = spark.createDataFrame([("A", 2023, Decimal(1), Decimal(2), None), ("B", 2023, Decimal(3), Decimal(4), None)],
                                   "patient_id string, payment_year int, raw_risk_score decimal(28,6), normalized_risk_score decimal(28,6), payment_risk_score decimal(28,6)")
    members = spark.createDataFrame([("A", "New", None), ("A", "Continuing", None), ("B", "New", None), ("C", "New", "ESRD")],
                                    "patient_id string, enrollment_status string, orec string")
    got = {tuple(r) for r in reports.risk_score_summary(scores, members).collect()}
    assert got == {(2023, "New", None, 2, 2.0, 3.0, None), (2023, "Continuing", None, 1, 1.0, 2.0, None)}
