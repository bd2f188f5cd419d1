"""Invoices paid twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costlens.operators.currency import folded
from costlens.sources.tables import Tables


def duplicate_payments(t: Tables, window_days: int = 20) -> DataFrame:
    """Paid invoices that repeat an earlier paid one of the same supplier, amount and currency.

    Two match if they carry the same invoice number, or dates at most ``window_days`` apart (the default
    keeps monthly bills apart). Accounts of the same name are one supplier. The earliest match
    is found from the first invoice of each number and of each day, so a supplier that sends the same
    amount very often is reduced to one row per day before any row is compared with others.
    """
    names = t.vendor_accounts.select("vendor_id", folded("vendor_name").alias("name")).filter("name <> ''")
    first = names.groupBy("name").agg(F.min("vendor_id").alias("_first"))
    suppliers = t.small(names.join(first, "name").select("vendor_id", "_first"), "vendor_accounts")
    paid = t.invoices_once(
        "vendor_id", "invoice_number", "invoice_date", "currency", "amount_gross",
        where=(F.col("status") == "Paid") & (F.col("amount_gross") > 0) & F.col("vendor_id").isNotNull()
        & F.col("currency").isNotNull() & F.col("invoice_date").isNotNull(),
    ).join(suppliers, "vendor_id", "left").select(
        "*", F.coalesce("_first", "vendor_id").alias("_supplier"), folded("currency").alias("_code"),
        F.when(folded("invoice_number") != "", folded("invoice_number")).alias("_number"),
    )
    bill = ["_supplier", "_code", "amount_gross"]
    place = F.struct("invoice_date", "invoice_id")

    numbers = paid.filter(F.col("_number").isNotNull()).groupBy(*bill, "_number").agg(
        F.min(place).alias("_by_number"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    days = paid.groupBy(*bill, "invoice_date").agg(F.min(place).alias("_of_day"), F.count(F.lit(1)).alias("n"))
    near = Window.partitionBy(*bill).orderBy(F.unix_date("invoice_date")).rangeBetween(-window_days, 0)
    days = days.withColumn("_by_date", F.min("_of_day").over(near)).filter(
        (F.col("n") > 1) | (F.col("_by_date") < F.col("_of_day"))).drop("n", "_of_day")

    matched = paid.join(numbers, [*bill, "_number"], "left").join(days, [*bill, "invoice_date"], "left")
    return matched.withColumn("_match", F.least("_by_number", "_by_date")).filter(F.col("_match") < place).select(
        "invoice_id", "vendor_id", "invoice_date", "currency", "amount_gross",
        F.col("_match.invoice_id").alias("original_invoice_id"),
    )
