"""The dashboard's star model: facts, dimensions and a calendar, written as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.sources.tables import Tables, table_location

#: Key of the member, in every dimension, for fact rows whose own value is missing or matches none. A dimension
#: with negative ids uses the next key below them.
UNKNOWN_KEY = -1
CALENDAR = "calendar"
#: Fact table -> its columns that lead to a dimension.
FACTS = {
    "invoices": {
        "vendor_id": "vendor_accounts", "cost_center_id": "cost_centers", "contract_id": "contracts",
        "invoice_date": CALENDAR, "due_date": CALENDAR, "paid_date": CALENDAR,
    },
    "license_usage_log": {"license_id": "software_licenses", "snapshot_date": CALENDAR},
}


def _date_key(col: str):
    return F.coalesce(F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col), F.lit(UNKNOWN_KEY)).cast("long")


def _unknown_key(members: DataFrame, key: str) -> int:
    lowest = members.agg(F.min(key)).first()[0]
    return min(UNKNOWN_KEY, (lowest or 0) - 1)


def _with_unknown(members: DataFrame, key: int = UNKNOWN_KEY) -> DataFrame:
    unknown = members.sparkSession.range(1).select(F.lit(key).cast("long").alias("member_key"))
    return members.unionByName(unknown, allowMissingColumns=True)


def _calendar(facts: dict[str, DataFrame]) -> DataFrame:
    """Every day from the earliest to the latest date in the facts."""
    spans = [
        facts[fact].agg(F.least(*[F.min(c) for c in dates], F.lit(None)).alias("a"), F.greatest(*[F.max(c) for c in dates], F.lit(None)).alias("b"))
        for fact, columns in FACTS.items()
        if (dates := [c for c, dimension in columns.items() if dimension == CALENDAR])
    ]
    span = reduce(DataFrame.unionByName, spans).agg(F.min("a").alias("a"), F.max("b").alias("b"))
    days = span.filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.select(_date_key("day").alias("member_key"), "day", F.year("day").alias("year"),
                       F.quarter("day").alias("quarter"), F.month("day").alias("month"))


def dashboard_model(t: Tables, target: str) -> DataFrame:
    """Write the star model to the new folder ``target``; return how many fact rows lead to "unknown".

    Each fact keeps its columns, repeated rows once, and gains a ``<column>_key`` for every column that leads to a dimension;
    it equals the ``member_key`` of exactly one member there.
    """
    facts = {"invoices": t.invoices_once(*schemas.INVOICES.fieldNames()),
             "license_usage_log": t.usage_once(*schemas.LICENSE_USAGE_LOG.fieldNames())}
    unknown = {CALENDAR: UNKNOWN_KEY}
    for name in schemas.STORED_TABLES:
        if name not in FACTS:
            key = schemas.key_column(name)
            members = t.table(name).filter(F.col(key).isNotNull())
            unknown[name] = _unknown_key(members, key)
            _with_unknown(members.withColumn("member_key", F.col(key)), unknown[name]).write.parquet(table_location(target, name))
    found = []
    for fact, columns in FACTS.items():
        rows = facts[fact]
        for column, dimension in columns.items():
            key = f"{column}_key"
            if dimension == CALENDAR:
                rows = rows.withColumn(key, _date_key(column))
                continue
            ids = t.small(t.table(dimension).select(F.col(schemas.key_column(dimension)).alias(key)), dimension)
            rows = rows.join(ids, rows[column] == ids[key], "left").withColumn(key, F.coalesce(key, F.lit(unknown[dimension]).cast("long")))
        rows.write.parquet(table_location(target, fact))
        facts[fact] = t.spark.read.schema(rows.schema).parquet(table_location(target, fact))
        lines = [
            F.struct(F.lit(fact).alias("fact_table"), F.lit(column).alias("fact_column"), F.lit(dimension).alias("dimension_table"),
                     F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col(f"{column}_key") == unknown[dimension]).alias("unknown_rows"))
            for column, dimension in columns.items()
        ]
        found.append(facts[fact].agg(F.array(*lines).alias("lines")).select(F.inline("lines")))
    _with_unknown(_calendar(facts)).write.parquet(table_location(target, CALENDAR))
    return reduce(DataFrame.unionByName, found)
