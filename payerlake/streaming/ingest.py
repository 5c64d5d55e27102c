"""Streaming ingest of medical claim lines with exact de-duplication.

Lines arrive as Parquet files in a landing folder. Each line is conformed to
the medical claim schema and keyed by a SHA-256 digest of all its columns, so
identical lines (NULLs included) share a key while reversals, which repeat
the claim and line number with negated amounts, keep their own.

Two checkpointed queries read the same stream:
* ``lines``: the first copy of each key, appended to a Parquet table as it
  arrives (file sink, exactly once);
* ``copies``: the running count of each key seen more than once, written per
  micro-batch into a folder named after the batch id, so a replayed batch
  overwrites itself. Keys seen once need no row: their count is 1.

After a stop, restarting with the same checkpoint folder resumes from the
last committed offsets. ``ingested_lines`` joins the two into the result,
which does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.sources.inputs import conform
from payerlake.sources.schemas import SCHEMAS

ROW_KEY = "_row_key"


def row_key(cols: list[str]) -> F.Column:
    """Digest of all columns; JSON keeps field names, so NULLs in different columns differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))


def claim_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Conformed, keyed stream of medical claim lines from the Parquet files of ``landing``.

    A batch takes all files that have arrived, or at most ``files_per_batch`` if given.
    """
    reader = spark.readStream.schema(SCHEMAS["medical_claim"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = conform(reader.parquet(landing), "medical_claim")
    return lines.withColumn(ROW_KEY, row_key(lines.columns))


def start_ingest(stream: DataFrame, out: str, available_now: bool = True):
    """Start both queries writing under ``out``; returns them (the caller awaits or stops)."""
    lines_q = (
        stream.dropDuplicates([ROW_KEY])
        .writeStream.format("parquet")
        .option("path", os.path.join(out, "lines"))
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "lines"))
        .outputMode("append")
    )
    counts = stream.groupBy(ROW_KEY).agg(F.count(F.lit(1)).alias("copies"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.where("copies > 1").write.mode("overwrite").parquet(os.path.join(out, "copies", f"batch_id={batch_id}"))

    copies_q = (
        counts.writeStream.foreachBatch(write_counts)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "copies"))
        .outputMode("update")
    )
    if available_now:
        lines_q = lines_q.trigger(availableNow=True)
        copies_q = copies_q.trigger(availableNow=True)
    return [lines_q.start(), copies_q.start()]


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct ingested line with ``copies``, the number of identical input lines."""
    lines = spark.read.parquet(os.path.join(out, "lines"))
    # Counts are cumulative per key; the latest batch holds the total of a repeated line.
    counts = (
        spark.read.parquet(os.path.join(out, "copies"))
        .groupBy(ROW_KEY)
        .agg(F.max_by("copies", "batch_id").alias("copies"))
    )
    cols = [f.name for f in SCHEMAS["medical_claim"].fields]
    copies = F.coalesce("copies", F.lit(1)).cast("long").alias("copies")
    return lines.join(counts, ROW_KEY, "left").select(*cols, copies)


def run_ingest(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Ingest everything available in ``landing`` and return the de-duplicated lines."""
    for q in start_ingest(claim_line_stream(spark, landing), out):
        q.awaitTermination()
    return ingested_lines(spark, out)
