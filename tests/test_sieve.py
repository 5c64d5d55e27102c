"""Semi-joins of wide rows with many keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from payerlake.functions.sieve import rows_of_keys


def test_rows_leave_before_the_exact_join(spark):
    """Few of the other rows reach the join by key, and the result is that of a semi-join."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 != 0, F.concat(F.lit("C"), F.col("id") % 5000)).alias("claim_id"), "id")
    keys = spark.range(300).select(F.concat(F.lit("C"), F.col("id") * 7).alias("claim_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = rows_of_keys(rows, keys, "claim_id")
        plan = found._jdf.queryExecution().sparkPlan().toString()
        exact = rows.join(keys, "claim_id", "left_semi")
        assert sorted(found.collect()) == sorted(exact.collect()) and found.count() > 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert -1 < plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")
