"""Day ranges and the joins built on them, against plain comparisons of dates. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from payerlake.functions.day_ranges import day_ranges, interval_ranges
from payerlake.operators.encounters import attach_professional_claims
from payerlake.operators.readmissions import encounter_overlaps
from tests.builders import table

LAST_DAY = date(9999, 12, 31)


def _stays(count, seed):
    """(encounter, patient, first day, last day): short, long, reversed, open and undated stays."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        start = date(2022, 1, 1) + timedelta(rng.randrange(300))
        rows.append((f"E{k:03}", f"P{k % 15}", start, start + timedelta(rng.choice([-2, 0, 1, 3, 9, 40, 400]))))
    rows += [("open", "P1", date(2022, 3, 1), LAST_DAY), ("undated", "P1", None, date(2022, 3, 2)),
             ("nobody", None, date(2022, 1, 1), date(2022, 12, 1)), ("old", "P2", date(1, 1, 1), date(2022, 2, 1))]
    return rows


def test_ranges_cover_exactly_the_days_of_an_interval(spark):
    spans = [(date(2022, 1, 1), date(2022, 1, 1) + timedelta(n)) for n in range(-1, 40)]
    spans += [(date(2022, 1, 1), LAST_DAY), (date(1, 1, 1), LAST_DAY), (None, LAST_DAY), (LAST_DAY, None)]
    got = spark.createDataFrame(spans, "a date, b date").select("a", "b", interval_ranges(F.col("a"), F.col("b")).alias("r"))
    for a, b, ranges in got.collect():
        if a is None or b is None:
            assert ranges is None
            continue
        assert len(ranges) <= 44
        edges = sorted((r.slot << r.level, (r.slot + 1) << r.level) for r in ranges)
        assert all(x[1] == y[0] for x, y in zip(edges, edges[1:]))
        if b < a:
            assert not edges
        else:
            assert (edges[0][0], edges[-1][1]) == (a.toordinal() - 1, b.toordinal())


def test_a_day_lies_in_one_range_of_each_level(spark):
    row = spark.createDataFrame([(date(2022, 5, 17),)], "a date").select(
        day_ranges(F.col("a"), F.array(F.lit(0), F.lit(3), F.lit(22))).alias("r")
    ).first()
    day = date(2022, 5, 17).toordinal() - 1
    assert [tuple(r) for r in row.r] == [(0, day), (3, day // 8), (22, 0)]


def test_overlapping_pairs_equal_brute_force(spark):
    rows = _stays(150, seed=3)
    expected = {
        (x[0], y[0]) for x in rows for y in rows
        if x[0] < y[0] and x[1] == y[1] is not None and None not in (*x, *y)
        and (any(x[2] <= day <= x[3] for day in y[2:]) or any(y[2] <= day <= y[3] for day in x[2:]))
    }
    stays = spark.createDataFrame(rows, "encounter_id string, patient_id string, admit_date date, discharge_date date")
    got = [(r.encounter_id_a, r.encounter_id_b) for r in encounter_overlaps(stays).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert any("open" in pair for pair in expected)


def test_attached_claims_equal_brute_force(spark):
    rng, stays = random.Random(4), _stays(60, seed=4)
    claims = []
    for k in range(200):
        start = date(2022, 1, 1) + timedelta(rng.randrange(420))
        claims.append((f"C{k:03}", f"P{k % 17}", start, start + timedelta(rng.choice([0, 0, 0, 1, 5, 30]))))
    claims += [("far", "P1", date(2500, 1, 1), LAST_DAY), ("undated", "P1", None, None), ("nobody", None, date(2022, 2, 1), date(2022, 2, 1))]
    lines = table(spark, "medical_claim", [
        {"claim_id": c, "patient_id": p, "claim_start_date": a, "claim_end_date": b, "place_of_service_code": "21"}
        for c, p, a, b in claims
    ])
    encounters = spark.createDataFrame(
        [(p, e, a, b) for e, p, a, b in stays],
        "patient_id string, encounter_id string, encounter_start_date date, encounter_end_date date",
    )
    got = {r.claim_id: r for r in attach_professional_claims(lines, encounters).collect()}
    assert len(got) == len(claims)
    counts = set()
    for c, p, a, b in claims:
        holding = [s[0] for s in stays if p is not None and s[1] == p and None not in (a, b, *s) and s[2] <= a and b <= s[3]]
        row = got[c]
        assert row.encounter_count == len(holding) and row.orphan_claim_flag == int(not holding)
        assert row.encounter_id == (holding[0] if len(holding) == 1 else None)
        counts.add(min(len(holding), 2))
    assert counts == {0, 1, 2} and got["far"].encounter_id == "open"
