"""Invoice amounts in PLN, at the exchange rate of the invoice date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costlens.functions.common import dec, rounded
from costlens.functions.joins import maybe_broadcast
from costlens.operators.cloud import CLOUD
from costlens.sources.tables import Tables

HOME_CURRENCY = "PLN"


def folded(col: str) -> Column:
    """Text for comparison without regard to letter case and outer white space."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def with_pln(t: Tables, invoices: DataFrame) -> DataFrame:
    """Add ``rate_to_pln`` and ``gross_pln`` to ``invoices``.

    The rate is that of the latest published day on or before the invoice date, and of several rates
    for that day the last published. Published rates are spread over the days they hold
    for, so that each invoice finds its rate by an equality join with a table of one row per
    currency and day; invoices dated after the last published day take that day's. No amount is taken
    over unconverted: without a rate both columns are NULL.
    """
    published = t.exchange_rates.select(folded("currency").alias("_code"), "rate_date", "rate_id", "rate_to_pln")
    published = published.filter(F.col("_code").isNotNull() & F.col("rate_date").isNotNull())
    days = F.datediff(F.max("rate_date"), F.min("rate_date")) + 1
    last, rows = published.agg(F.max("rate_date"), F.countDistinct("_code") * days).first()
    last = F.lit(last).cast("date")
    newest = published.groupBy("_code", "rate_date").agg(F.max(F.struct("rate_id", "rate_to_pln")).alias("r"))
    following = F.lead("rate_date").over(Window.partitionBy("_code").orderBy("rate_date"))
    daily = newest.withColumn("_until", F.coalesce(F.date_sub(following, 1), last)).select(
        "_code", F.explode(F.sequence("rate_date", "_until")).alias("_day"), F.col("r.rate_to_pln").alias("_rate"))
    found = (
        invoices.withColumn("_code", folded("currency"))
        .withColumn("_day", F.when(F.col("invoice_date") > last, last).otherwise(F.col("invoice_date")))
        .join(maybe_broadcast(daily, rows or 0), ["_code", "_day"], "left")
    )
    rate = F.when(F.col("_code") == HOME_CURRENCY.lower(), F.lit(1)).otherwise(F.col("_rate"))
    return (
        found.withColumn("rate_to_pln", rate.cast("decimal(10,4)"))
        .withColumn("gross_pln", rounded(F.col("amount_gross") * F.col("rate_to_pln")))
        .drop("_code", "_day", "_rate")
    )


def fx_normalized_spend(t: Tables) -> DataFrame:
    """Every invoice with its gross amount in PLN."""
    inv = t.invoices_once("invoice_date", "vendor_id", "cost_center_id", "category", "currency", "amount_gross")
    return with_pln(t, inv).select(
        "invoice_id", "invoice_date", "vendor_id", "cost_center_id", "category", "currency", "amount_gross",
        "rate_to_pln", "gross_pln",
    )


def pln_totals() -> list[Column]:
    """Aggregates over converted invoices: their number, their sum, and how many have no rate."""
    return [
        F.count(F.lit(1)).alias("invoice_count"),
        dec(F.coalesce(F.sum("gross_pln"), F.lit(0))).alias("spend_pln"),
        F.count_if(F.col("amount_gross").isNotNull() & F.col("gross_pln").isNull()).alias("unconverted_count"),
    ]


def cloud_chargeback(t: Tables) -> DataFrame:
    """Monthly cloud cost per cost center: its own invoices and its share of the others.

    Invoices of no active cost center are shared among those with a positive cost of their own in that
    month, in proportion to it. Where there are none, the shared cost keeps a row without cost center.
    """
    inv = t.invoices_once("cost_center_id", "invoice_date", "currency", "amount_gross",
                          where=(F.col("category") == CLOUD) & F.col("invoice_date").isNotNull())
    valued = with_pln(t, inv).filter(F.col("gross_pln").isNotNull())
    active = t.centers(F.lit(True).alias("_active"), active_only=True)
    cells = (
        valued.join(active, "cost_center_id", "left")
        .groupBy(F.trunc("invoice_date", "month").alias("month"), F.when(F.col("_active"), F.col("cost_center_id")).alias("cost_center_id"))
        .agg(F.sum("gross_pln").alias("cost"))
    )
    # At most one row per cost center and month is left here.
    month = Window.partitionBy("month")
    direct, cost = F.col("cost_center_id").isNotNull(), F.col("cost").cast("double")
    bears = direct & (F.col("cost") > 0)
    out = (
        cells.withColumn("_base", F.sum(F.when(bears, F.col("cost"))).over(month).cast("double"))
        .withColumn("_shared", F.sum(F.when(~direct, F.col("cost"))).over(month).cast("double"))
        .filter(direct | F.col("_base").isNull())
        .withColumn("direct_pln", dec(F.when(direct, F.col("cost")).otherwise(F.lit(0))))
        .withColumn("shared_pln", F.when(~direct, cost).when(bears, F.coalesce(F.col("_shared") * cost / F.col("_base"), F.lit(0.0))).otherwise(F.lit(0.0)))
    )
    return out.select("month", "cost_center_id", "direct_pln", "shared_pln",
                      (F.col("direct_pln").cast("double") + F.col("shared_pln")).alias("total_pln"))
