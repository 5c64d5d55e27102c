"""Loaders, output tests, the risk history and the streaming jobs.

Rows written here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import table
from payerlake.sources.lookups import read_lookup_csv
from payerlake.sources.providers import load_provider_directory


def test_lookup_csv_keeps_codes_and_reads_blanks_as_null(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "terminology.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('code_set,code,description,severity\nbill_type,0110,"Hospital, inpatient",\nms_drg,001,null,\n'
                'gender, male ,NULL,\n')
    rows = read_lookup_csv(spark, path, "terminology").collect()
    assert [r.code for r in rows] == ["0110", "001", " male "]
    assert rows[0].description == "Hospital, inpatient"
    assert rows[1].description is None and rows[2].description is None and rows[0].severity is None


def test_provider_parts_are_read_with_null_markers(spark):
    folder = tempfile.mkdtemp(prefix="providers-")
    lines = ['"1234567890","1","Individual",,,"Name, With Comma",\\N,,,,,,2024-01-31,\\N,"N"']
    for part in range(2):
        with gzip.open(os.path.join(folder, f"provider_{part}.csv.gz"), "wt") as f:
            f.write("\n".join(lines) + "\n")
    df = load_provider_directory(spark, os.path.join(folder, "provider_*.csv.gz"))
    rows = df.collect()
    assert len(rows) == 2 and rows[0].npi == "1234567890"
    assert rows[0].provider_name == "Name, With Comma" and rows[0].parent_organization_name is None
    assert rows[0].primary_taxonomy_code is None and str(rows[0].last_updated) == "2024-01-31"
    assert dict(df.dtypes)["deactivation_date"] == "date"


def _claim_rows(prefix, n):
    return [
        {"claim_id": f"{prefix}{i % 5}", "claim_line_number": i % 3, "patient_id": "P", "claim_start_date": "2022-01-03",
         "paid_amount": 10, "allowed_amount": None if i % 4 else 12, "data_source": "feed"}
        for i in range(n)
    ]


def test_ingest_resumes_without_loss_or_double_counting(spark):
    from payerlake.streaming.ingest import ingested_lines, run_ingest

    landing = tempfile.mkdtemp(prefix="landing-")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    first = table(spark, "medical_claim", _claim_rows("A", 12))
    first.coalesce(1).write.parquet(os.path.join(landing, "batch1"))
    shutil.copy(next(p for p in (os.path.join(landing, "batch1", f) for f in os.listdir(os.path.join(landing, "batch1")))
                     if p.endswith(".parquet")), os.path.join(landing, "part1.parquet"))
    run_ingest(spark, landing, out)
    second = table(spark, "medical_claim", _claim_rows("A", 7) + [{**_claim_rows("A", 1)[0], "paid_amount": -10}])
    second.coalesce(1).write.parquet(os.path.join(landing, "batch2"))
    shutil.copy(next(p for p in (os.path.join(landing, "batch2", f) for f in os.listdir(os.path.join(landing, "batch2")))
                     if p.endswith(".parquet")), os.path.join(landing, "part2.parquet"))
    got = run_ingest(spark, landing, out)
    # Running again with nothing new changes nothing.
    again = ingested_lines(spark, out)
    everything = first.unionByName(second)
    want = {tuple(r[:-1]): r[-1] for r in everything.groupBy(*everything.columns).count().collect()}
    have = {tuple(r[:-1]): r[-1] for r in got.collect()}
    assert have == want
    assert again.count() == got.count()


def test_ingest_writes_counts_of_repeated_lines_only(spark):
    from payerlake.streaming.ingest import run_ingest

    folder = tempfile.mkdtemp(prefix="landing-")
    rows = _claim_rows("A", 5)
    table(spark, "medical_claim", rows + rows[:1]).coalesce(1).write.parquet(os.path.join(folder, "claims"))
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    got = run_ingest(spark, os.path.join(folder, "claims"), out)
    assert sorted(r.copies for r in got.collect()) == [1, 1, 1, 1, 2]
    assert [r.copies for r in spark.read.parquet(os.path.join(out, "copies")).collect()] == [2]


def test_monthly_spend_stream_equals_batch(spark):
    from payerlake.streaming.monthly_spend import run_monthly_spend

    med_landing = tempfile.mkdtemp(prefix="med-")
    rx_landing = tempfile.mkdtemp(prefix="rx-")
    med = table(spark, "medical_claim", _claim_rows("M", 9) + [{"claim_id": "late", "paid_amount": 5}])
    med.coalesce(1).write.mode("overwrite").parquet(os.path.join(med_landing, "m"))
    rx = table(spark, "pharmacy_claim", [{"claim_id": "R", "dispensing_date": "2022-02-01", "paid_amount": 3}])
    rx.coalesce(1).write.mode("overwrite").parquet(os.path.join(rx_landing, "r"))
    out = os.path.join(tempfile.mkdtemp(prefix="spend-"), "out")
    got = {(r.source, r.year_month): (r.lines, float(r.paid), float(r.allowed))
           for r in run_monthly_spend(spark, os.path.join(med_landing, "m"), os.path.join(rx_landing, "r"), out).collect()}
    assert got == {("medical", "202201"): (9, 90.0, 36.0), ("medical", None): (1, 5.0, 0.0), ("pharmacy", "202202"): (1, 3.0, 0.0)}


def test_streams_read_tables_stored_as_folders(spark):
    from payerlake.plans import jobs

    folder = tempfile.mkdtemp(prefix="tables-")
    claims = table(spark, "medical_claim", _claim_rows("M", 9))
    claims.repartition(3).write.parquet(os.path.join(folder, "medical_claim.parquet"))
    fills = table(spark, "pharmacy_claim", [{"claim_id": "R", "dispensing_date": "2022-02-01", "paid_amount": 3}])
    fills.write.parquet(os.path.join(folder, "pharmacy_claim.parquet"))
    assert jobs.claims_stream_ingest(spark, folder).agg(F.sum("copies")).first()[0] == 9
    totals = {(r.source, r.year_month): r.lines for r in jobs.stream_monthly_spend(spark, folder).collect()}
    assert totals == {("medical", "202201"): 9, ("pharmacy", "202202"): 1}
