"""Encounter stitching against its definition, on hand-built and random claims."""

from __future__ import annotations

import datetime as dt
import random

from builders import d
from payerlake.operators.encounters import stitch_encounters

COLS = "patient_id string, claim_id string, data_source string, facility_npi string, start_date date, " \
       "end_date date, discharge_disposition_code string"


def stitch(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return {(r.patient_id, r.claim_id): r.encounter_id for r in stitch_encounters(df).collect()}


def brute_force(rows):
    """The definition, literally: number claims, link pairs, close, take the first closing id."""
    out = {}
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[0], []).append(r)
    far = dt.date.max
    for p, claims in by_patient.items():
        if p is None:
            for c in claims:
                out[(p, c[1])] = None
            continue
        claims.sort(key=lambda c: (c[5] is None, c[5] or far, c[4] is None, c[4] or far, c[1], c[2] or ""))
        n = len(claims)
        links = []
        for i in range(n):
            for j in range(i + 1, n):
                a, b = claims[i], claims[j]
                if a[3] is None or a[3] != b[3] or a[5] is None:
                    continue
                same_end = b[5] is not None and a[5] == b[5]
                overlap = b[4] is not None and a[5] >= b[4]
                cont = b[4] is not None and a[6] == "30" and a[5] + dt.timedelta(days=1) == b[4]
                if same_end or overlap or cont:
                    links.append((i, j))
        closing = [k for k in range(n) if not any(a <= k < b for a, b in links)]
        for k in range(n):
            first = min(c for c in closing if c >= k)
            out[(p, claims[k][1])] = claims[first][1]
    return out


def test_claim_from_another_facility_between_linked_claims_joins(spark):
    rows = [
        ("P1", "A", "s", "F1", d("2022-01-01"), d("2022-01-05"), "01"),
        ("P1", "C", "s", "F1", d("2022-01-04"), d("2022-01-10"), "01"),
        ("P1", "B", "s", "F2", d("2022-01-06"), d("2022-01-07"), "01"),
    ]
    assert stitch(spark, rows) == {("P1", "A"): "C", ("P1", "B"): "C", ("P1", "C"): "C"}


def test_next_day_continuation_needs_still_a_patient(spark):
    rows = [
        ("P1", "A", "s", "F1", d("2022-01-01"), d("2022-01-05"), "30"),
        ("P1", "B", "s", "F1", d("2022-01-06"), d("2022-01-08"), "01"),
        ("P2", "C", "s", "F1", d("2022-01-01"), d("2022-01-05"), "01"),
        ("P2", "D", "s", "F1", d("2022-01-06"), d("2022-01-08"), "01"),
    ]
    got = stitch(spark, rows)
    assert got[("P1", "A")] == "B" and got[("P2", "C")] == "C" and got[("P2", "D")] == "D"


def test_null_patient_and_null_facility(spark):
    rows = [
        (None, "N", "s", "F1", d("2022-01-01"), d("2022-01-02"), "01"),
        ("P1", "A", "s", None, d("2022-01-01"), d("2022-01-05"), "01"),
        ("P1", "B", "s", None, d("2022-01-02"), d("2022-01-06"), "01"),
        ("P1", "C", "s", "F1", None, None, "01"),
    ]
    got = stitch(spark, rows)
    assert got[(None, "N")] is None
    assert got[("P1", "A")] == "A" and got[("P1", "B")] == "B" and got[("P1", "C")] == "C"


def test_random_claims_match_the_definition(spark):
    rng = random.Random(7)
    base = dt.date(2022, 1, 1)
    rows = []
    for i in range(400):
        # One placeholder patient holds a large share of the claims.
        patient = "HOT" if rng.random() < 0.35 else f"P{rng.randrange(40)}"
        start = base + dt.timedelta(days=rng.randrange(120))
        end = start + dt.timedelta(days=rng.randrange(-1, 9))
        if rng.random() < 0.03:
            start = None
        if rng.random() < 0.03:
            end = None
        facility = None if rng.random() < 0.05 else f"F{rng.randrange(3)}"
        disposition = "30" if rng.random() < 0.3 else "01"
        rows.append((patient, f"C{i:04d}", "s", facility, start, end, disposition))
    assert stitch(spark, rows) == brute_force(rows)
