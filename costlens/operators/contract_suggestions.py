"""The contract that an invoice without one most likely belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.common import month_start
from costlens.sources.tables import Tables


def _terms_by_month(t: Tables, first, last) -> DataFrame:
    """Each contract once for every month of its term in which invoices without a contract were dated."""
    start, end = F.greatest("start_date", F.lit(first)), F.least("end_date", F.lit(last))
    terms = t.contracts.filter("vendor_id is not null and start_date <= end_date").filter(start <= end)
    months = F.sequence(month_start(start), month_start(end), F.expr("interval 1 month"))
    return terms.select("vendor_id", "contract_id", "start_date", "end_date", F.col("cost_center_id").alias("center"),
                        F.explode(months).alias("month"))


def contract_suggestions(t: Tables) -> DataFrame:
    """Invoices without a contract, each with the vendor's contract in force on its date.

    A contract of the invoice's cost center comes first, then the one that started last, then the lowest id.

    The question is answered once for each vendor and day with such invoices, not for each invoice:
    terms are cut into months, so that a day meets only the contracts of its own month, and a
    large vendor is spread over its days.
    """
    inv = t.invoices_once("vendor_id", "invoice_date", "cost_center_id",
                          where="contract_id is null and vendor_id is not null and invoice_date is not null")
    asked = inv.select("vendor_id", "invoice_date").distinct()
    first, last = t.invoices.filter("contract_id is null").agg(F.min("invoice_date"), F.max("invoice_date")).first()
    terms = _terms_by_month(t, F.lit(first).cast("date"), F.lit(last).cast("date"))
    fits = asked.withColumn("month", month_start("invoice_date")).join(terms, ["vendor_id", "month"]).filter(
        F.col("invoice_date").between(F.col("start_date"), F.col("end_date")))
    latest = F.max(F.struct("start_date", (-F.col("contract_id")).alias("order"), "contract_id", "center"))
    by_center = fits.groupBy("vendor_id", "invoice_date", "center").agg(latest.alias("best"), F.count(F.lit(1)).alias("n"))
    by_day = by_center.groupBy("vendor_id", "invoice_date").agg(
        F.max("best").alias("any"), F.sum("n").alias("fitting_contracts"),
        F.map_from_entries(F.collect_list(F.when(F.col("center").isNotNull(), F.struct("center", "best.contract_id")))).alias("own"))
    own = F.try_element_at("own", F.col("cost_center_id"))
    return inv.join(by_day, ["vendor_id", "invoice_date"]).select(
        "invoice_id", F.coalesce(own, F.col("any.contract_id")).alias("suggested_contract_id"), "fitting_contracts",
        own.isNotNull().alias("same_cost_center"))
