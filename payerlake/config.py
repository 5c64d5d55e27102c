"""Run parameters shared by every mart."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Fixed run stamp used when none is given, so that re-running a build over the
# same inputs reproduces the same rows (and the risk snapshot stays idempotent).
DEFAULT_RUN_TS = datetime(2024, 1, 1, 0, 0, 0)


# Defined choices of the marts that can be corrected, with what the correction does.
CORRECTIONS = {
    "service labels": "a claim line with several service labels counts under the first only, in spend and encounters",
    "stay cost": "an encounter's amounts include the professional claims that fit it alone",
    "providers": "a provider seen in several roles has one row",
    "member months": "a patient with several payers in a month has one row in the PMPM tables",
    "crude readmissions": "the crude 30-day flag means a next stay within 30 days, not any later stay",
    "continuing members": "continuing members are those covered in all months of the collection year, over all spans",
    "hierarchy": "an outranked HCC is left out, even where the HCC that replaces it is outranked too",
    "category count": "exactly ten HCCs get the factor for ten or more",
    "birth after death": "a birth date after the death date is reported whatever the patient's genders",
}


@dataclass(frozen=True)
class Config:
    """Parameters of one mart build.

    payment_year: CMS-HCC payment year; diagnoses come from the year before.
    model_version: risk model label carried on every HCC row.
    run_ts: run stamp written to CCSR and HCC outputs.
    calendar_years: inclusive (first, last) years of the member-month calendar.
    record_type: 'ip' or 'op', which default CCSR category the singular table keeps.
    dxccsr_version / prccsr_version: CCSR version labels.
    corrections: names from ``CORRECTIONS`` to apply; none by default.
    """

    payment_year: int = 2023
    model_version: str = "CMS-HCC-V24"
    run_ts: datetime = DEFAULT_RUN_TS
    calendar_years: tuple[int, int] = (2013, 2023)
    record_type: str = "ip"
    dxccsr_version: str = "2023.1"
    prccsr_version: str = "2023.1"
    corrections: frozenset[str] = frozenset()
    marts: frozenset[str] = field(
        default_factory=lambda: frozenset(
            {
                "service_category",
                "encounter",
                "core",
                "member_months",
                "pmpm",
                "readmissions",
                "ccsr",
                "chronic_conditions",
                "cms_hcc",
                "claims_date_profiling",
                "data_profiling",
            }
        )
    )
    output_prefix: str | None = None

    def __post_init__(self):
        unknown = set(self.corrections) - set(CORRECTIONS)
        if unknown:
            raise ValueError(f"unknown corrections: {', '.join(sorted(unknown))}")

    @property
    def collection_year(self) -> int:
        return self.payment_year - 1

    @property
    def run_ts_text(self) -> str:
        return self.run_ts.strftime("%Y-%m-%d %H:%M:%S")
