"""Data-quality checks of medical claims on hand-made rows."""

from __future__ import annotations

from builders import table
from payerlake.operators import data_quality as dq
from payerlake.plans.marts import Marts
from payerlake.plans.staging import Stager

COMPLETE = {c: "1" for c in dq.MISSING_BOTH + dq.MISSING_INSTITUTIONAL if not c.endswith("_date")} | {
    "claim_line_number": 1, "claim_type": "institutional", "claim_start_date": "2022-01-01", "claim_end_date": "2022-01-02",
    "paid_date": "2022-02-01",
}


def _failures(spark, rows):
    found = dq.claim_failures(dq.claim_checks(table(spark, "medical_claim", rows)))
    return sorted((r.claim_id or "", r.claim_type, r.test_name) for r in found.collect())


def test_each_claim_reports_every_failed_test_once(spark):
    rows = [
        COMPLETE | {"claim_id": "clean"},
        COMPLETE | {"claim_id": "twice"}, COMPLETE | {"claim_id": "twice"}, COMPLETE | {"claim_id": "twice", "claim_line_number": 2},
        COMPLETE | {"claim_id": "untyped", "claim_type": None},
        COMPLETE | {"claim_id": "mistyped", "claim_type": "professional"},
        COMPLETE | {"claim_id": "dates", "claim_start_date": "2022-01-03", "admission_date": "2022-01-03", "discharge_date": "2022-01-02"},
        COMPLETE | {"claim_id": "gaps", "facility_npi": None}, COMPLETE | {"claim_id": "gaps", "claim_line_number": 2, "hcpcs_code": None},
    ]
    assert _failures(spark, rows) == [
        ("dates", "all", "claim start date after claim end date"),
        ("dates", "institutional", "admission date after discharge date"),
        ("gaps", "institutional", "facility_npi missing"),
        ("gaps", "institutional", "hcpcs_code missing"),
        ("mistyped", "all", "claim_type mapping incorrect"),
        ("mistyped", "professional", "place_of_service_code missing"),
        ("twice", "all", "duplicate medical claims"),
        ("untyped", "all", "claim_type missing"),
    ]
    assert _failures(spark, []) == []


def test_headers_are_compared_within_a_claim_type(spark):
    line = COMPLETE | {"claim_id": "A"}
    visit = line | {"claim_type": "professional", "place_of_service_code": "11"}
    rows = [line, line | {"claim_line_number": 2, "ms_drg_code": "2"}, line | {"ms_drg_code": "3"}, visit, visit | {"ms_drg_code": "9"}]
    mc = table(spark, "medical_claim", rows)
    details = dq.dq_header_details(dq.dq_header_failures(mc, dq.claim_checks(mc))).collect()
    assert [(r.claim_id, r.claim_type, r.test_name) for r in details] == [("A", "institutional", "ms_drg_code duplicated")]


class CountingStager(Stager):
    """Counts how often the tables it writes scan medical claims."""

    scans = 0

    def __call__(self, name, df):
        self.scans += df._jdf.queryExecution().executedPlan().toString().count("medical_claim.parquet]")
        return super().__call__(name, df)


def test_all_checks_together_scan_medical_claims_three_times(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    stage = CountingStager(spark)
    result = Marts.read(spark, sf0001, stager=stage).dq_test_result
    later = result._jdf.queryExecution().executedPlan().toString().count("medical_claim.parquet]")
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert stage.scans + later == 3
