"""Each published table equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from payerlake.operators import (
    data_quality,
    date_profiling,
    member_months,
    pmpm,
    service_categories,
)
from payerlake.plans import jobs

CASES = {
    "professional_service_labels": service_categories.PROFESSIONAL_SERVICE_LABELS_SQL,
    "institutional_service_labels": service_categories.INSTITUTIONAL_SERVICE_LABELS_SQL,
    "service_category_grouper": service_categories.SERVICE_CATEGORY_GROUPER_SQL,
    "member_months": member_months.MEMBER_MONTHS_SQL,
    "member_months_count": member_months.MEMBER_MONTHS_COUNT_SQL,
    "patient_spend": pmpm.PATIENT_SPEND_SQL,
    "spend_pivot_level_1": pmpm.SPEND_PIVOT_LEVEL_1_SQL,
    "spend_pivot_level_2": pmpm.SPEND_PIVOT_LEVEL_2_SQL,
    "pmpm_prep": pmpm.PMPM_PREP_SQL,
    "pmpm": pmpm.PMPM_SQL,
    "medical_claim_dates": date_profiling.MEDICAL_CLAIM_DATES_SQL,
    "pharmacy_claim_dates": date_profiling.PHARMACY_CLAIM_DATES_SQL,
    "duplicate_dates": date_profiling.DUPLICATE_DATES_SQL,
    "date_summary": date_profiling.DATE_SUMMARY_SQL,
    "date_issues": date_profiling.DATE_ISSUES_SQL,
    "claims_without_enrollment": date_profiling.CLAIMS_WITHOUT_ENROLLMENT_SQL,
    **data_quality.REFERENCE_SQL,
    "multi_category_claims": service_categories.MULTI_CATEGORY_CLAIMS_SQL,
    "multi_category_lines": service_categories.MULTI_CATEGORY_LINES_SQL,
}

# The odd tables hold NULLs, repeated rows and repeated keys; checked for the
# tables most sensitive to them.
ODD_CASES = [
    "service_category_grouper",
    "pmpm",
    "dq_test_result",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf0001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), CASES[name], sf0001)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, odd), CASES[name], odd)


def test_reference_results_are_not_empty(sf0001):
    from compare import duckdb_rows

    for name in ["service_category_grouper", "pmpm", "dq_test_detail"]:
        _, rows = duckdb_rows(CASES[name], sf0001)
        assert rows, name

