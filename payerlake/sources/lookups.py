"""Code sets and value sets: loading, conforming and size-checked broadcast.

Lookups are supplied by the user (the real code sets are licensed data). They
arrive as Parquet tables or as delimited text; either way codes are kept
exactly as written, and an empty field or the text ``null`` becomes NULL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.sources.inputs import conform, table_path
from payerlake.sources.schemas import SCHEMAS



def null_if_blank(c):
    """Empty text or the word null (any case) becomes NULL."""
    return F.when((c == F.lit("")) | (F.lower(c) == F.lit("null")), F.lit(None)).otherwise(c)


def conform_lookup(df: DataFrame, name: str) -> DataFrame:
    """Declared columns and types of lookup ``name``, blanks and 'null' as NULL."""
    df = conform(df, name)
    cols = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_if_blank(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_lookup_csv(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a delimited lookup with its declared schema.

    The text is read as strings first, so leading zeros and case survive; a
    byte-order mark on the first header name is dropped; quoted fields may hold
    the delimiter.
    """
    schema = SCHEMAS[name]
    raw = (
        spark.read.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    renamed = raw.toDF(*[c.lstrip("﻿") for c in raw.columns]) if header else raw.toDF(
        *[f.name for f in schema.fields]
    )
    texts = renamed.select(*[null_if_blank(F.col(c)).alias(c) for c in renamed.columns])
    return conform_lookup(texts, name)


def load_value_sets(terminology: DataFrame, value_set: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed terminology and value-set lookups, each tagged with its source."""
    term = conform_lookup(terminology, "terminology").withColumn("source", F.lit("terminology"))
    vs = conform_lookup(value_set, "value_set").withColumn("source", F.lit("value_set"))
    return term, vs


class Lookups:
    """The bundle of lookup tables an operator may read.

    Lookups are joined without broadcast hints: Spark broadcasts a side only
    when its size (file statistics when planning, actual shuffle size under
    adaptive execution) is under ``spark.sql.autoBroadcastJoinThreshold``, and
    falls back to a shuffled join otherwise. Code sets are megabytes, so they
    are broadcast; a lookup that outgrows the threshold is still joined safely.
    """

    NAMES = ("terminology", "value_set", "ccsr_dx_map", "chronic_rules", "hcc_factors", "provider")

    def __init__(
        self,
        terminology: DataFrame,
        value_set: DataFrame,
        ccsr_dx_map: DataFrame,
        chronic_rules: DataFrame,
        hcc_factors: DataFrame,
        provider: DataFrame,
    ):
        self.terminology = terminology
        self.value_set = value_set
        self.ccsr_dx_map = ccsr_dx_map
        self.chronic_rules = chronic_rules
        self.hcc_factors = hcc_factors
        self.provider = provider

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "Lookups":
        """Lookups stored as Parquet tables in a folder."""
        return cls(**{n: conform_lookup(spark.read.parquet(table_path(location, n)), n) for n in cls.NAMES})

    @classmethod
    def read_catalog(cls, spark: SparkSession, schema: str) -> "Lookups":
        """Lookups from the tables of their names in a schema of the catalog."""
        return cls(**{n: conform_lookup(spark.table(f"{schema}.{n}"), n) for n in cls.NAMES})

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, a table derived from lookup ``name``, for joining against claims.

        The join strategy is left to Spark's size threshold (see the class
        docstring); this is the one place to change that policy.
        """
        return df

    def codes(self, code_set: str) -> DataFrame:
        """Distinct codes of one terminology set, one column ``code``."""
        df = self.terminology.filter(F.col("code_set") == code_set).select("code").distinct()
        return self.small("terminology", df)

    def code_descriptions(self, code_set: str, code_col: str, desc_col: str) -> DataFrame:
        """(code, description) of one terminology set, one row per code.

        Sets with several rows per code (APR-DRG severities) keep each distinct
        description once.
        """
        df = (
            self.terminology.filter(F.col("code_set") == code_set)
            .select(F.col("code").alias(code_col), F.col("description").alias(desc_col))
            .distinct()
        )
        return self.small("terminology", df)

    def members(self, set_name: str, *cols: str) -> DataFrame:
        """Rows of one value set, with the chosen columns."""
        df = self.value_set.filter(F.col("set_name") == set_name)
        if cols:
            df = df.select(*cols)
        return self.small("value_set", df)

    def factors(self, factor_type: str, model_version: str) -> DataFrame:
        df = self.hcc_factors.filter(
            (F.col("factor_type") == factor_type) & (F.col("model_version") == model_version)
        )
        return self.small("hcc_factors", df)

    def rules(self) -> DataFrame:
        return self.small("chronic_rules", self.chronic_rules)

    def dx_map(self) -> DataFrame:
        return self.small("ccsr_dx_map", self.ccsr_dx_map)

    @cached_property
    def provider_directory(self) -> DataFrame:
        # The directory grows with the provider universe, not with claims, but
        # it is not hinted: the adaptive planner broadcasts it when it is small.
        return self.provider
