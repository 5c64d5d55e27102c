"""Bulk reference loads: many compressed delimited parts matching a name pattern.

The provider directory is published as gzip CSV parts without a header; some
dialects write NULL as ``\\N``. Spark reads the parts in parallel (gzip files
are split per file) and decompresses them by extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.sources.inputs import conform
from payerlake.sources.schemas import SCHEMAS

NULL_MARKER = "\\N"


def load_bulk_reference(
    spark: SparkSession, pattern: str, name: str, header: bool = False, null_value: str = NULL_MARKER
) -> DataFrame:
    """Load every part matching ``pattern`` (a path glob) as lookup ``name``.

    Fields are read as text with the declared column names, then cast to the
    declared types; an empty field or ``null_value`` becomes NULL.
    """
    schema = SCHEMAS[name]
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(pattern)
    )
    blanks = [
        F.when((F.col(f.name) == "") | (F.col(f.name) == F.lit(null_value)), F.lit(None))
        .otherwise(F.col(f.name))
        .alias(f.name)
        for f in schema.fields
    ]
    return conform(raw.select(*blanks), name)


def load_provider_directory(spark: SparkSession, pattern: str) -> DataFrame:
    """The provider directory, one row per NPI, from gzip CSV parts."""
    return load_bulk_reference(spark, pattern, "provider")
