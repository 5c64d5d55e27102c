"""Bucketed ordered scans equal single-window scans, with one dominant partition."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from payerlake.functions.ordered import first_at_or_after, next_row, running_max


def _data(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        p = "HOT" if rng.random() < 0.5 else f"P{rng.randrange(20)}"
        rows.append((p, rng.randrange(30), i, rng.randrange(1000), None if rng.random() < 0.7 else f"v{i}"))
    return spark.createDataFrame(rows, "p string, bucket int, k int, value int, tag string")


def test_running_max(spark):
    df = _data(spark)
    got = {r.k: r.m for r in running_max(df, ["p"], "bucket", "k", "value", "m").collect()}
    w = Window.partitionBy("p").orderBy("bucket", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.k: r.m for r in df.withColumn("m", F.max("value").over(w)).collect()}
    assert got == want


def test_first_at_or_after(spark):
    df = _data(spark)
    got = {r.k: r.f for r in first_at_or_after(df, ["p"], "bucket", "k", "tag", "f").collect()}
    w = Window.partitionBy("p").orderBy("bucket", "k").rowsBetween(0, Window.unboundedFollowing)
    want = {r.k: r.f for r in df.withColumn("f", F.first("tag", ignorenulls=True).over(w)).collect()}
    assert got == want


def test_next_row(spark):
    df = _data(spark).withColumn("s", F.struct("k", "value"))
    got = {r.k: (r.n.k if r.n else None) for r in next_row(df, ["p"], "bucket", "k", "s", "n").collect()}
    w = Window.partitionBy("p").orderBy("bucket", "k")
    want = {r.k: r.n for r in df.withColumn("n", F.lead("k").over(w)).collect()}
    assert got == want
