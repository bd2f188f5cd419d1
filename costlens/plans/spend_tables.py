"""Jobs that write tables of spend in PLN: totals, merged vendors, the taxonomy and the nightly refresh.

Each job writes its tables into a new folder and never touches the tables it reads. A run that
failed left an incomplete folder behind; run it again into another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from costlens import schemas
from costlens.functions.common import dec, month_start
from costlens.operators.currency import fx_normalized_spend, pln_totals, with_pln
from costlens.operators.procurement import normalized_name
from costlens.operators.spend import TAXONOMY_SCHEMA, reference_taxonomy
from costlens.plans.governance import validate_invoices
from costlens.plans.maintenance import merge_invoice_feed
from costlens.sources import files
from costlens.sources.tables import Tables, table_location

CONTRADICTORY = "CONTRADICTORY_DELIVERY"


def _stored(df: DataFrame, root: str, name: str) -> DataFrame:
    df.write.parquet(table_location(root, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_location(root, name))


def publish_pln_spend(t: Tables, target: str) -> DataFrame:
    """Write the invoices in PLN and their totals per year, category, vendor and cost center.

    Beside each total stands the number of invoices that it misses for want of a rate.
    """
    invoices = _stored(fx_normalized_spend(t), target, "invoices_pln")
    keys = ["invoice_year", "category", "vendor_id", "cost_center_id"]
    cells = invoices.withColumn("invoice_year", F.year("invoice_date")).groupBy(*keys).agg(*pln_totals())
    cells = _stored(cells, target, "pln_totals")
    for key in keys:
        sums = [F.sum(c).cast(cells.schema[c].dataType).alias(c) for c in ("invoice_count", "spend_pln", "unconverted_count")]
        _stored(cells.groupBy(key).agg(*sums), target, f"pln_by_{key}")
    return invoices


def load_taxonomy(t: Tables, location: str) -> DataFrame:
    """Add the reference taxonomy's categories that the lookup at ``location`` lacks; return the lookup."""
    rows = reference_taxonomy(t.spark)
    if files.exists(t.spark, location):
        stored = t.spark.read.schema(TAXONOMY_SCHEMA).parquet(location)
        rows = rows.join(stored, "invoice_category", "left_anti")
    rows.coalesce(1).write.mode("append").parquet(location)
    return t.spark.read.schema(TAXONOMY_SCHEMA).parquet(location)


def taxonomy_coverage(t: Tables, taxonomy: DataFrame) -> DataFrame:
    """Invoices and PLN spend per category of the lookup, and per category that it misses."""
    spent = with_pln(t, t.invoices_once("category", "invoice_date", "currency", "amount_gross"))
    per_category = spent.groupBy(F.col("category").alias("invoice_category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gross_pln").alias("pln"))
    return taxonomy.join(per_category, "invoice_category", "full").select(
        "invoice_category", "it_tower", "it_service", "cost_type",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("invoice_count"),
        dec(F.coalesce("pln", F.lit(0))).alias("total_pln"),
    )


def consolidate_vendors(t: Tables, target: str) -> DataFrame:
    """Give accounts of the same name one supplier id, and point contracts, licenses and invoices to it.

    Writes the mapping and the three tables with the new ids, and returns what each supplier now holds.
    An account without a name stands alone; ids of no account stay as they are.
    """
    accounts = t.vendor_accounts.select("vendor_id", normalized_name().alias("name"))
    named = accounts.filter("name <> ''").groupBy("name").agg(F.min("vendor_id").alias("first_id"))
    mapping = accounts.join(named, "name", "left").select("vendor_id", F.coalesce("first_id", "vendor_id").alias("supplier_id"))
    mapping = _stored(mapping, target, "vendor_suppliers")
    lookup = t.small(mapping, "vendor_accounts")

    def moved(rows: DataFrame, name: str) -> DataFrame:
        found = rows.join(lookup, "vendor_id", "left").withColumn("vendor_id", F.coalesce("supplier_id", "vendor_id"))
        return _stored(found.select(rows.columns), target, name)

    invoices = moved(t.invoices_once(*schemas.INVOICES.fieldNames()), "invoices")
    parts = [
        moved(t.contracts, "contracts").groupBy("vendor_id").agg(F.count(F.lit(1)).alias("contract_count")),
        moved(t.software_licenses, "software_licenses").groupBy("vendor_id").agg(F.count(F.lit(1)).alias("license_count")),
        with_pln(t, invoices).groupBy("vendor_id").agg(*pln_totals()),
    ]
    out = mapping.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("account_count"))
    for part in parts:
        out = out.join(part.withColumnRenamed("vendor_id", "supplier_id"), "supplier_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contract_count", "license_count", "invoice_count")]
    return out.select("supplier_id", "account_count", *counts, dec(F.coalesce("spend_pln", F.lit(0))).alias("spend_pln"))


def nightly_spend_refresh(t: Tables, target: str) -> DataFrame:
    """Gate the delivered invoices, merge the accepted ones and renew each cost center's monthly spend.

    Deliveries of an unknown or inactive cost center are rejected, and so are accepted ones that contradict each
    other: same invoice, batch and time, other content. Writes ``deliveries`` with their
    verdicts, ``invoice_quarantine``, the merged ``invoices`` and ``monthly_spend``. With the merged
    invoices as stored ones, the same feed changes nothing.
    """
    gated = validate_invoices(t.invoice_feed, t.cost_centers, t.row_count("cost_centers")).distinct()
    reason = F.col("reject_reason")
    same = Window.partitionBy("invoice_id", "received_at", "batch_id")
    clash = reason.isNull() & (F.count_if(reason.isNull()).over(same) > 1)
    deliveries = _stored(gated.withColumn("reject_reason", F.when(clash, F.lit(CONTRADICTORY)).otherwise(reason)), target, "deliveries")
    _stored(deliveries.filter(reason.isNotNull()), target, "invoice_quarantine")
    merged = merge_invoice_feed(t.invoices, deliveries.filter(reason.isNull()), table_location(target, "invoices"))
    spend = with_pln(t, merged.select("cost_center_id", "invoice_date", "currency", "amount_gross")).groupBy(
        "cost_center_id", month_start("invoice_date").alias("month")).agg(*pln_totals())
    return _stored(spend, target, "monthly_spend")
