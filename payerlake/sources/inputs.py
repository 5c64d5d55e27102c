"""Binding and conforming the three claims inputs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.sources.schemas import SCHEMAS


# Every table that the marts read: claims, enrollment and code sets.
INPUT_TABLES = [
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


class MissingColumnError(ValueError):
    """An input lacks a column that the marts require."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of input ``name`` in order, cast to their types.

    Values pass through unchanged (no trimming, re-casing or dedupe). A missing
    required column fails the run instead of silently becoming NULL.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name} is missing required columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(location, f"{name}.parquet")


def read_claims_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Bind one of the three inputs (medical_claim, eligibility, pharmacy_claim).

    ``location`` is a folder holding ``<name>.parquet``. The Parquet reader gets the
    declared schema, so the scan never infers types and column pruning reaches the files.
    """
    if name not in SCHEMAS:
        raise KeyError(name)
    path = table_path(location, name)
    conform(spark.read.parquet(path), name)  # a missing column is an error, not a column of NULLs
    return conform(spark.read.schema(SCHEMAS[name]).parquet(path), name)


@dataclass(frozen=True)
class ClaimsInputs:
    """The three conformed inputs."""

    medical_claim: DataFrame
    eligibility: DataFrame
    pharmacy_claim: DataFrame


def read_inputs(spark: SparkSession, location: str) -> ClaimsInputs:
    return ClaimsInputs(
        medical_claim=read_claims_input(spark, "medical_claim", location),
        eligibility=read_claims_input(spark, "eligibility", location),
        pharmacy_claim=read_claims_input(spark, "pharmacy_claim", location),
    )


def read_catalog_inputs(spark: SparkSession, schema: str) -> ClaimsInputs:
    """The three inputs from the tables of their names in a schema of the catalog."""
    return ClaimsInputs(**{
        name: conform(spark.table(f"{schema}.{name}"), name)
        for name in ("medical_claim", "eligibility", "pharmacy_claim")
    })


def register_tables(spark: SparkSession, location: str, schema: str) -> None:
    """Register the Parquet tables of a folder in a new schema of the catalog, without copying them."""
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in INPUT_TABLES:
        spark.catalog.createTable(f"{schema}.{name}", path=table_path(location, name), source="parquet")
