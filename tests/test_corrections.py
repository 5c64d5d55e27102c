"""Optional corrections: off by default, each on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import d, table
from payerlake.config import CORRECTIONS, Config
from payerlake.operators import core, data_quality, hcc, pmpm, readmissions
from payerlake.operators.service_categories import first_label
from payerlake.plans.corrections import correction_impact
from payerlake.plans.marts import Marts
from test_marts_cases import _lookups


def on(name):
    return Config(corrections=frozenset({name}))


def test_corrections_are_off_by_default_and_known_by_name():
    assert Config().corrections == frozenset()
    with pytest.raises(ValueError, match="typo"):
        on("typo")


def test_a_line_with_two_labels_is_spent_once(spark):
    mc = table(spark, "medical_claim", [{"claim_id": "A", "claim_line_number": 1, "patient_id": "P", "claim_start_date": "2022-01-01", "paid_amount": 5}])
    labels = spark.createDataFrame(
        [("A", 1, "Outpatient", "Urgent Care"), ("A", 1, "Ancillary", "Lab")],
        "claim_id string, claim_line_number int, service_category_1 string, service_category_2 string",
    )
    rx = table(spark, "pharmacy_claim", [])
    assert len(pmpm.patient_spend(mc, rx, labels).collect()) == 2
    once = pmpm.patient_spend(mc, rx, first_label(labels)).collect()
    assert [(r.service_category_1, r.total_paid) for r in once] == [("Ancillary", 5)]


def test_a_stay_cost_includes_the_professional_claims_that_fit_it_alone(spark):
    amounts = {"paid_amount": 2, "allowed_amount": 3, "total_cost_amount": None}
    mc = table(spark, "medical_claim", [{"claim_id": c, "patient_id": "P", "claim_line_number": n, **amounts} for c in "FVW" for n in (1, 2)])
    money = "paid_amount decimal(28,2), allowed_amount decimal(28,2), charge_amount decimal(28,2), total_cost_amount decimal(28,2)"
    encounters = spark.createDataFrame([("E", Decimal(4), None, Decimal(1), None), ("G", Decimal(9), None, None, None)], f"encounter_id string, {money}")
    stitched = spark.createDataFrame([("P", "F", "E")], "patient_id string, claim_id string, encounter_id string")
    fits = spark.createDataFrame(
        [("P", "F", "E", 1), ("P", "V", "E", 1), ("P", "W", None, 2)], "patient_id string, claim_id string, encounter_id string, encounter_count int"
    )
    got = {r.encounter_id: tuple(r)[1:] for r in core.add_professional_cost(encounters, mc, stitched, fits).collect()}
    assert got == {"E": (8, 6, 1, None), "G": (9, None, None, None)}


def test_a_provider_in_two_roles_has_one_row(spark):
    mc = table(spark, "medical_claim", [{"facility_npi": "1", "billing_npi": "1"}, {"rendering_npi": "2"}])
    directory = table(spark, "provider", [{"npi": "1"}, {"npi": "2"}, {"npi": "3"}])
    assert sorted(r.npi for r in core.core_provider(mc, directory).collect()) == ["1", "1", "2"]
    assert sorted(r.npi for r in core.core_provider(mc, directory, once=True).collect()) == ["1", "2"]


def test_a_month_with_two_payers_is_one_member_month(spark):
    months = spark.createDataFrame([("P", "202201"), ("P", "202201")], "patient_id string, year_month string")
    spend = spark.createDataFrame(
        [], "patient_id string, year_month string, service_category_1 string, service_category_2 string, total_paid decimal(28,2), total_allowed decimal(28,2)"
    )
    assert pmpm.pmpm_prep(months, spend).count() == 2
    assert pmpm.pmpm_prep(months, spend, one_payer=True).count() == 1


def test_crude_readmissions_within_thirty_days(spark):
    stays = [("A", "2022-01-01", "2022-01-05"), ("B", "2022-02-04", "2022-02-06"), ("C", "2022-06-01", "2022-06-02")]
    frame = spark.createDataFrame([(e, "P", d(a), d(b)) for e, a, b in stays], "encounter_id string, patient_id string, admit_date date, discharge_date date")

    def flags(**options):
        return {r.encounter_id: r.readmit_30_flag for r in readmissions.readmission_crude(frame, **options).collect()}

    assert flags() == {"A": 1, "B": 1, "C": 0}
    assert flags(within_window=True) == {"A": 1, "B": 0, "C": 0}


def test_continuing_members_are_covered_all_year(spark):
    span = {"enrollment_end_date": "2022-12-31", "gender": "male"}
    rows = [span | {"patient_id": "long", "enrollment_start_date": "2020-01-01"},
            span | {"patient_id": "late", "enrollment_start_date": "2022-02-01"},
            span | {"patient_id": "gone", "enrollment_start_date": "2020-01-01", "enrollment_end_date": "2021-12-31"}]
    elig = table(spark, "eligibility", rows)

    def status(cfg):
        return {r.patient_id: (r.enrollment_status, r.enrollment_status_default) for r in hcc.hcc_members(elig, cfg).collect()}

    assert status(Config()) == {"long": ("New", True), "late": ("New", False), "gone": ("New", True)}
    assert status(on("continuing members")) == {"long": ("Continuing", False), "late": ("New", False), "gone": ("New", True)}


def test_an_outranked_category_is_left_out(spark):
    lookups = _lookups(spark, [{"set_name": "hcc_hierarchy", "code": a, "category": b} for a, b in [("9", "10"), ("9", "11"), ("10", "11")]], [])
    mapping = spark.createDataFrame([("P", "x", h) for h in ["9", "10", "11", "40"]], "patient_id string, condition_code string, hcc_code string")

    def kept(cfg):
        return {r.hcc_code for r in hcc.hcc_hierarchy(mapping, lookups, cfg).collect()}

    assert kept(Config()) == {"9", "10", "40"}
    assert kept(on("hierarchy")) == {"9", "40"}


def test_ten_categories_get_a_count_factor(spark):
    segment = {"enrollment_status": "Continuing", "medicaid_status": "No", "dual_status": "Non", "orec": "Aged", "institutional_status": "No"}
    factor = segment | {"model_version": "CMS-HCC-V24", "factor_type": "count", "payment_hcc_count": ">=10", "coefficient": "0.5"}
    hierarchy = spark.createDataFrame([("P", str(h)) for h in range(10)], "patient_id string, hcc_code string")
    members = spark.createDataFrame([("P", *segment.values())], "patient_id string, " + ", ".join(f"{c} string" for c in segment))
    members = members.selectExpr("*", *[f"false AS {c}" for c in hcc.DEFAULT_FLAGS])

    def factors(cfg):
        return hcc.hcc_count_factors(hierarchy, members, _lookups(spark, [], [factor]), cfg).count()

    assert (factors(Config()), factors(on("category count"))) == (0, 1)


def test_birth_after_death_whatever_the_genders(spark):
    elig = table(spark, "eligibility", [{"patient_id": "P", "birth_date": "2022-01-02", "death_date": "2022-01-01"}, {"patient_id": "Q"}])
    assert data_quality.dq_eligibility_plausibility(elig).count() == 0
    got = data_quality.dq_eligibility_plausibility(elig, any_gender=True).collect()
    assert [(r.patient_id, r.test_name) for r in got] == [("P", "birth date after death date")]


def test_impact_agrees_with_marts_that_apply_the_correction(spark, sf0001):
    impact = {r.correction: (r.reference_value, r.corrected_value) for r in correction_impact(Marts.read(spark, sf0001)).collect()}
    assert set(impact) == set(CORRECTIONS)
    corrected = Marts.read(spark, sf0001, Config(corrections=frozenset({"providers", "member months"})))
    assert impact["providers"][1] == corrected.core_provider.count() < impact["providers"][0]
    assert impact["member months"][1] == corrected.pmpm_prep.count() < impact["member months"][0]


def test_impact_computes_each_figure_by_itself(spark, sf0001, capsys):
    correction_impact(Marts.read(spark, sf0001)).explain("simple")
    assert "Join" not in capsys.readouterr().out  # only written figures are left to put together
