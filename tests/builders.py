"""Small hand-built inputs for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from payerlake.sources.schemas import SCHEMAS


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of input ``name`` with every declared column; missing fields are NULL."""
    schema = SCHEMAS[name]
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, str) and f.dataType.simpleString() == "date":
                v = d(v)
            if isinstance(v, (int, float, str)) and f.dataType.simpleString().startswith("decimal"):
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)
