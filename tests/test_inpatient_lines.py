"""Tables about encounters read the lines of acute inpatient claims alone, and lose nothing by it."""

from __future__ import annotations

from payerlake.operators import chronic, core
from payerlake.operators.encounters import acute_claim_ids
from payerlake.plans.marts import Marts
from tests.builders import table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_claim_is_acute_if_its_lines_together_qualify(spark):
    # Claims made up for the test.
    mc = table(spark, "medical_claim", [
        {"claim_id": "A", "revenue_center_code": "0110"},
        {"claim_id": "A", "bill_type_code": "111", "ms_drg_code": "001"},
        {"claim_id": "B", "revenue_center_code": "0110", "bill_type_code": "111"},
        {"claim_id": None, "revenue_center_code": "0110", "bill_type_code": "111", "ms_drg_code": "001"},
    ])
    known, none = spark.createDataFrame([("001",)], "code string"), spark.createDataFrame([], "code string")
    assert [r.claim_id for r in acute_claim_ids(mc, known, none).collect()] == ["A"]


def test_encounters_and_conditions_equal_those_of_all_lines(spark, sf0001):
    marts = Marts.read(spark, sf0001)
    few = marts.core_encounter
    assert "encounter_grouper" not in vars(marts) and "service_category_grouper" not in vars(marts)
    assert 0 < marts.inpatient_lines.count() < marts.mc.count()
    plain = ["encounter_id", "patient_id", "encounter_start_date", "encounter_end_date", "paid_amount", "total_cost_amount"]
    descriptions = {
        c: marts.lk.code_descriptions(s, c, d) for c, s, d in [
            ("admit_source_code", "admit_source", "admit_source_description"),
            ("admit_type_code", "admit_type", "admit_type_description"),
            ("discharge_disposition_code", "discharge_disposition", "discharge_disposition_description"),
            ("ms_drg_code", "ms_drg", "ms_drg_description"),
            ("apr_drg_code", "apr_drg", "apr_drg_description"),
        ]
    }
    every = core.core_encounter(marts.core_medical_claim, marts.encounter_grouper, descriptions)
    assert _rows(few.select(*plain)) == _rows(every.select(*plain))
    standard = chronic.cms_chronic_standard(every, marts.core_condition, marts.core_procedure, marts.lk)
    assert _rows(marts.cms_chronic_standard) == _rows(standard)
