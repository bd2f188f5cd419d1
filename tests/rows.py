"""Building small typed tables from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costlens import schemas
from costlens.sources.tables import Tables

D = dt.date


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``table``'s declared schema; columns a row omits are NULL."""
    schema = schemas.ALL_TABLES[table]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"unknown columns for {table}: {unknown}"
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle over hand-written rows; tables not given are empty."""
    return Tables.from_frames(spark, **{name: frame(spark, name, r) for name, r in rows.items()})
