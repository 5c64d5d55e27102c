"""Helpers that compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "medical_claim",
    "eligibility",
    "pharmacy_claim",
    "provider",
    "terminology",
    "value_set",
    "ccsr_dx_map",
    "chronic_rules",
    "hcc_factors",
]


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def assert_same_rows(spark_df, sql: str, sf_dir: str, columns: list[str] | None = None):
    """Spark and DuckDB results are equal as multisets of rows (floats to 9 places)."""
    cols, duck = duckdb_rows(sql, sf_dir)
    columns = columns or spark_df.columns
    missing = [c for c in columns if c not in cols]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [cols.index(c) for c in columns]
    expected = Counter(tuple(norm(r[i]) for i in idx) for r in duck)
    got = Counter(tuple(norm(v) for v in r) for r in spark_df.select(*columns).collect())
    extra = got - expected
    lost = expected - got
    assert not extra and not lost, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(lost.values())} missing rows, e.g. {list(lost)[:3]}"
    )
    return sum(got.values())
