"""Hand-computed cases for member months, risk scores and readmissions.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from builders import d, table
from payerlake.config import Config
from payerlake.operators import hcc, readmissions
from payerlake.operators.member_months import member_months


def test_member_months_examples(spark):
    elig = table(
        spark,
        "eligibility",
        [
            {"patient_id": "A", "payer": "X", "enrollment_start_date": "2022-01-31", "enrollment_end_date": "2022-03-01"},
            {"patient_id": "B", "payer": "X", "enrollment_start_date": "2022-05-20", "enrollment_end_date": "2022-05-03"},
            {"patient_id": "C", "payer": "X", "enrollment_start_date": "2022-05-20", "enrollment_end_date": None},
            {"patient_id": "D", "payer": None, "enrollment_start_date": "2023-12-15", "enrollment_end_date": "2024-02-01"},
            {"patient_id": "E", "payer": "X", "enrollment_start_date": "2022-06-20", "enrollment_end_date": "2022-04-03"},
        ],
    )
    got = sorted((r.patient_id, r.payer, r.year_month) for r in member_months(elig).collect())
    assert got == [
        ("A", "X", "202201"),
        ("A", "X", "202202"),
        ("A", "X", "202203"),
        ("B", "X", "202205"),
        ("D", None, "202312"),
    ]


def _lookups(spark, value_set_rows, factor_rows):
    from payerlake.sources.lookups import Lookups

    def empty(name):
        return table(spark, name, [])

    return Lookups(
        terminology=empty("terminology"),
        value_set=table(spark, "value_set", value_set_rows),
        ccsr_dx_map=empty("ccsr_dx_map"),
        chronic_rules=empty("chronic_rules"),
        hcc_factors=table(spark, "hcc_factors", factor_rows),
        provider=empty("provider"),
    )


def test_hierarchy_keeps_text_smallest_outranking_category(spark):
    vs = [{"set_name": "hcc_hierarchy", "code": a, "category": b} for a, b in
          [("9", "10"), ("9", "11"), ("10", "11"), ("17", "18"), ("17", "19"), ("18", "19")]]
    lk = _lookups(spark, vs, [])
    mapping = spark.createDataFrame(
        [("P", "x", h) for h in ["9", "10", "11"]] + [("Q", "x", h) for h in ["17", "18", "19"]],
        "patient_id string, condition_code string, hcc_code string",
    )
    got = {(r.patient_id, r.hcc_code) for r in hcc.hcc_hierarchy(mapping, lk, Config()).collect()}
    assert got == {("P", "9"), ("P", "10"), ("Q", "17")}


def test_scores_round_at_each_step(spark):
    factors = [
        {"model_version": "CMS-HCC-V24", "factor_type": "normalization", "payment_year": 2023, "coefficient": "1.127"},
        {"model_version": "CMS-HCC-V24", "factor_type": "coding_adjustment", "payment_year": 2023, "coefficient": "0.059"},
    ]
    lk = _lookups(spark, [], factors)
    rows = spark.createDataFrame(
        [("P", Decimal("0.600")), ("P", Decimal("0.400")), ("Q", Decimal("0.250"))],
        "patient_id string, coefficient decimal(10,3)",
    )
    got = {r.patient_id: r for r in hcc.patient_risk_scores(rows, lk, Config()).collect()}
    assert got["P"].raw_risk_score == Decimal("1.000000")
    assert got["P"].normalized_risk_score == Decimal("0.887000")
    assert got["P"].payment_risk_score == Decimal("0.835000")
    lk_other_year = _lookups(spark, [], factors)
    later = hcc.patient_risk_scores(rows, lk_other_year, Config(payment_year=2030)).collect()
    assert all(r.normalized_risk_score is None and r.payment_risk_score is None for r in later)


def test_count_buckets_skip_exactly_ten(spark):
    segment = {"enrollment_status": "Continuing", "medicaid_status": "No", "dual_status": "Non",
               "orec": "Aged", "institutional_status": "No"}
    factors = [
        {"model_version": "CMS-HCC-V24", "factor_type": "count", **segment, "payment_hcc_count": b,
         "description": f"{b} payment groups", "coefficient": "0.100"}
        for b in ["4", "5", "6", "7", "8", "9", ">=10"]
    ]
    lk = _lookups(spark, [], factors)
    hier = spark.createDataFrame(
        [(p, str(i)) for p, n in [("three", 3), ("four", 4), ("ten", 10), ("eleven", 11)] for i in range(n)],
        "patient_id string, hcc_code string",
    )
    demo = spark.createDataFrame(
        [(p, *segment.values()) for p in ["three", "four", "ten", "eleven"]],
        "patient_id string, enrollment_status string, medicaid_status string, dual_status string, orec string, "
        "institutional_status string",
    )
    got = {r.patient_id: r.description for r in hcc.hcc_count_factors(hier, demo, lk, Config()).collect()}
    assert got == {"four": "4 payment groups", "eleven": ">=10 payment groups"}


def test_age_groups_and_new_enrollee_years(spark):
    elig = table(
        spark,
        "eligibility",
        [
            {"patient_id": "new66", "gender": "female", "birth_date": "1956-06-01",
             "enrollment_start_date": "2022-03-01", "enrollment_end_date": "2022-08-31", "medicare_status_code": "10",
             "dual_status_code": "02"},
            {"patient_id": "cont66", "gender": "male", "birth_date": "1956-06-01",
             "enrollment_start_date": "2022-01-01", "enrollment_end_date": "2022-12-31", "medicare_status_code": "20"},
            {"patient_id": "none", "gender": "x", "birth_date": "1920-01-01",
             "enrollment_start_date": "2019-01-01", "enrollment_end_date": None},
        ],
    )
    got = {r.patient_id: r for r in hcc.hcc_members(elig, Config()).collect()}
    assert (got["new66"].enrollment_status, got["new66"].age_group, got["new66"].gender) == ("New", "66", "Female")
    assert (got["new66"].dual_status, got["new66"].medicaid_status, got["new66"].orec) == ("Full", "Yes", "Aged")
    assert (got["cont66"].enrollment_status, got["cont66"].age_group, got["cont66"].orec) == (
        "Continuing", "65-69", "Disabled")
    assert got["none"].enrollment_status == "New" and got["none"].enrollment_status_default is True
    assert got["none"].age_group == ">=95" and got["none"].gender is None


def _augmented(spark, rows):
    cols = ("encounter_id string, patient_id string, admit_date date, discharge_date date, "
            "discharge_disposition_code string, facility_npi string, ms_drg_code string, paid_amount decimal(28,2), "
            "length_of_stay int, index_admission_flag int, planned_flag int, specialty_cohort string, died_flag int, "
            "diagnosis_ccs string, disqualified_encounter_flag int")
    return spark.createDataFrame(rows, cols)


def test_thirty_day_boundary_and_unplanned(spark):
    def r(e, a, dd, planned=0, dq=0):
        return (e, "P", d(a), d(dd), "01", "F", "1", Decimal("1.00"), 1, 1, planned, "Medicine", 0, "1", dq)

    rows = [
        r("E1", "2022-01-01", "2022-01-01"),
        r("E2", "2022-01-31", "2022-02-02", planned=1),
        r("E3", "2022-03-05", "2022-03-06"),
        r("E9", "2022-02-10", "2022-02-11", dq=1),
    ]
    got = {x.encounter_id: x for x in readmissions.readmission_summary(_augmented(spark, rows)).collect()}
    assert "E9" not in got
    assert (got["E1"].days_to_readmit, got["E1"].readmit_30_flag, got["E1"].unplanned_readmit_30_flag) == (30, 1, 0)
    assert (got["E2"].days_to_readmit, got["E2"].readmit_30_flag) == (31, 0)
    assert got["E3"].had_readmission_flag == 0 and got["E3"].readmission_encounter_id is None


def test_crude_pairing_counts_any_later_stay(spark):
    enc = spark.createDataFrame(
        [("A", "P", d("2022-01-01"), d("2022-01-02")), ("B", "P", d("2022-04-02"), d("2022-04-03")),
         ("C", "P", d("2022-05-01"), d("2022-04-01"))],
        "encounter_id string, patient_id string, admit_date date, discharge_date date",
    )
    got = {x.encounter_id: x for x in readmissions.readmission_crude(enc).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].days_to_readmit, got["A"].readmit_30_flag) == (90, 1)


def test_overlaps_include_same_day_transfer(spark):
    enc = spark.createDataFrame(
        [("A", "P", d("2022-01-01"), d("2022-01-05")), ("B", "P", d("2022-01-05"), d("2022-01-07")),
         ("C", "P", d("2022-01-09"), d("2022-01-10")), ("D", "P", None, d("2022-01-06"))],
        "encounter_id string, patient_id string, admit_date date, discharge_date date",
    )
    got = {(r.encounter_id_a, r.encounter_id_b) for r in readmissions.encounter_overlaps(enc).collect()}
    assert got == {("A", "B")}
