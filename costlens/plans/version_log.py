"""The change log of the stored invoices: what each day's deliveries did to the table.

The log is a ledger. Every entry adds or removes copies of one invoice row on one day, so the stored
invoices plus all entries up to a day are the table after that day. A run appends only what the log
lacks, also for a day that was logged before its last deliveries came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.common import as_date, utc_date
from costlens.functions.joins import maybe_broadcast
from costlens.sources import files
from costlens.sources.tables import Tables

COLUMNS = schemas.INVOICES.fieldNames()


def _summed(entries: DataFrame) -> DataFrame:
    """One row per day and invoice row, without those whose changes cancel out."""
    total = entries.groupBy("change_date", *COLUMNS).agg(F.sum("copies_change").alias("copies_change"))
    return total.filter("copies_change <> 0").select("change_date", "copies_change", *COLUMNS)


def invoice_changes(t: Tables) -> DataFrame:
    """Every change that the feed makes to the stored invoices, by UTC day of arrival.

    After a day, each invoice delivered so far stands once, in its newest delivery. Identical deliveries count
    once; deliveries that contradict each other (same invoice, time and batch) are ignored.
    """
    row = F.struct(*COLUMNS)
    delivered = t.invoice_feed.groupBy("invoice_id", "received_at", "batch_id").agg(
        F.min(row).alias("v"), F.max(row).alias("other")).filter(F.col("v").eqNullSafe(F.col("other")))
    newest = delivered.groupBy("invoice_id", utc_date("received_at").alias("change_date")).agg(
        F.max(F.struct("received_at", "batch_id", "v"))["v"].alias("v"))
    # An invoice has at most one version a day, so these windows stay small.
    earlier = Window.partitionBy("invoice_id").orderBy("change_date")
    versions = newest.withColumn("old", F.lag("v").over(earlier))
    added = versions.select("change_date", F.lit(1).cast("long").alias("copies_change"), "v.*")
    replaced = versions.filter("old is not null").select("change_date", F.lit(-1).cast("long"), "old.*")
    first = versions.filter("old is null").select("invoice_id", "change_date")
    first = maybe_broadcast(first, t.row_count("invoice_feed"))
    removed = t.invoices.join(first, "invoice_id").select("change_date", F.lit(-1).cast("long"), *COLUMNS)
    return _summed(added.union(replaced).union(removed))


def update_version_log(t: Tables, location: str) -> DataFrame:
    """Bring the log at ``location``, a folder per day, up to date and return it."""
    changes = invoice_changes(t)
    if files.exists(t.spark, location):
        stored = read_version_log(t, location).withColumn("copies_change", -F.col("copies_change"))
        changes = _summed(changes.union(stored))
    # Range partitions hold few days each, and a busy day is split by invoice.
    changes.repartitionByRange("change_date", "invoice_id").write.mode("append").partitionBy("change_date").parquet(location)
    return read_version_log(t, location)


def read_version_log(t: Tables, location: str) -> DataFrame:
    schema = "change_date date, copies_change long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.INVOICES.fields)
    return _summed(t.spark.read.schema(schema).parquet(location))


def invoices_as_of(t: Tables, log: DataFrame, day: dt.date | str) -> DataFrame:
    """The stored invoices as they were after ``day``, rebuilt from the first version and the log."""
    start = t.invoices.select(F.lit(1).cast("long").alias("copies"), *COLUMNS)
    changes = log.filter(F.col("change_date") <= F.lit(as_date(day))).select("copies_change", *COLUMNS)
    rows = start.union(changes).groupBy(*COLUMNS).agg(F.sum("copies").alias("copies")).filter("copies > 0")
    return rows.select(*COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS)
