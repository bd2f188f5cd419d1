"""What contracts and licenses commit the company to: next year's cost, overbilling, missing seats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.common import dec, rounded
from costlens.operators.currency import pln_totals, with_pln
from costlens.sources.tables import Tables


def next_year_commitments(t: Tables, plan_year: int = 2026) -> DataFrame:
    """Per active cost center: what ``plan_year`` already costs through contracts, licenses and worn-out devices.

    A contract counts for its days in force in that year. A license under such a contract is part of it, whichever
    cost center pays for it.
    """
    first, last = dt.date(plan_year, 1, 1), dt.date(plan_year, 12, 31)
    end = F.when(F.col("auto_renewal") == 1, F.lit(last)).otherwise(F.least(F.col("end_date"), F.lit(last)))
    end = F.when((F.coalesce(F.col("auto_renewal"), F.lit(0)) == 1) | F.col("end_date").isNotNull(), end)
    days = F.datediff(end, F.greatest("start_date", F.lit(first))) + 1
    contracts = (
        t.contracts.filter("status = 'Active' and annual_value is not null and start_date is not null")
        .select("contract_id", "cost_center_id", "annual_value", days.alias("days")).filter("days > 0")
    )
    covered = t.small(contracts.select("contract_id"), "contracts")
    licenses = t.software_licenses.filter("is_active = 1").join(covered, "contract_id", "left_anti")
    assets = t.hardware_assets.filter((F.col("is_active") == 1) & F.col("end_of_life_date").between(F.lit(first), F.lit(last)))
    none = F.lit(None).cast("decimal(38,2)")
    items = (
        contracts.select("cost_center_id", dec(F.col("annual_value") * F.col("days")).alias("contract"), none.alias("license"), none.alias("refresh"))
        .union(licenses.select("cost_center_id", none, dec("annual_cost"), none))
        .union(assets.select("cost_center_id", none, none, dec("purchase_price")))
    )
    sums = items.groupBy("cost_center_id").agg(*[F.sum(c).alias(c) for c in ("contract", "license", "refresh")])
    year = (last - first).days + 1
    out = t.cost_centers.filter("is_active = 1").select("cost_center_id", "annual_budget").join(sums, "cost_center_id", "left")
    out = out.select(
        "cost_center_id", "annual_budget", F.coalesce(rounded(F.col("contract").cast("decimal(28,2)") / F.lit(year)), dec(F.lit(0))).alias("contract_cost"),
        F.coalesce("license", dec(F.lit(0))).alias("license_cost"), F.coalesce("refresh", dec(F.lit(0))).alias("refresh_cost"))
    total = dec(F.col("contract_cost") + F.col("license_cost") + F.col("refresh_cost"))
    return out.withColumn("committed_total", total).withColumn("budget_left", dec(F.col("annual_budget") - F.col("committed_total")))


def license_compliance(t: Tables) -> DataFrame:
    """Per supplier and product: seats that people hold against seats purchased, and the yearly cost of those missing.

    Several seats of one product held by one person need one; seats without a person each need one. Lapsed licenses
    entitle nobody, but their seats still in use are needed.
    """
    licenses = t.software_licenses.filter("license_type = 'Per-Seat'")
    seats = t.license_assignments.filter("released_date is null").select("license_id", "employee_id")
    held = seats.join(t.small(licenses.select("license_id", "vendor_id", "product_name"), "software_licenses"), "license_id")
    bought = F.when(F.col("is_active") == 1, F.col("seats_purchased")).otherwise(0).cast("long")
    rows = licenses.select("vendor_id", "product_name", bought.alias("bought"), F.col("unit_price_monthly").alias("price"),
                           F.lit(None).cast("long").alias("employee_id"), F.lit(0).alias("nobody"))
    rows = rows.union(held.select("vendor_id", "product_name", F.lit(0).cast("long"), F.lit(None).cast("decimal(10,2)"),
                                  "employee_id", F.col("employee_id").isNull().cast("int")))
    # One row per person and product first, so that a product held by everybody is counted in parts.
    people = rows.groupBy("vendor_id", "product_name", "employee_id").agg(F.sum("bought").alias("bought"), F.max("price").alias("price"), F.sum("nobody").alias("nobody"))
    found = people.groupBy("vendor_id", "product_name").agg(
        F.coalesce(F.sum("bought"), F.lit(0)).alias("entitled_seats"), (F.count("employee_id") + F.sum("nobody")).alias("needed_seats"), F.max("price").alias("price"))
    found = found.withColumn("missing_seats", F.greatest(F.col("needed_seats") - F.col("entitled_seats"), F.lit(0)))
    cost = F.when(F.col("missing_seats") == 0, dec(F.lit(0))).otherwise(dec(F.col("missing_seats").cast("decimal(18,0)") * 12 * F.col("price")))
    return found.withColumn("missing_annual_cost", cost).drop("price")


def contract_billing_check(t: Tables) -> DataFrame:
    """Per contract and contract year: what was billed under it against its annual value.

    Invoices dated outside the contract's term, or without a date to tell, form a line without a year; nothing was agreed for them.
    """
    inv = with_pln(t, t.invoices_once("contract_id", "invoice_date", "currency", "amount_gross", where="contract_id is not null"))
    terms = t.small(t.contracts.select("contract_id", "start_date", "end_date", "annual_value"), "contracts")
    years = F.year("invoice_date") - F.year("start_date")
    # A contract from 29 February starts its other years on the 28th.
    begun = years + F.when(F.add_months("start_date", 12 * years) <= F.col("invoice_date"), 1).otherwise(0)
    within = F.col("invoice_date").between(F.col("start_date"), F.col("end_date"))
    billed = inv.join(terms, "contract_id").groupBy("contract_id", F.when(within, begun).cast("int").alias("contract_year")).agg(
        *pln_totals(), F.first("annual_value").alias("annual_value"))
    agreed = dec(F.when(F.col("contract_year").isNull(), F.lit(0)).otherwise(F.col("annual_value")))
    excess = F.when(agreed.isNotNull(), F.greatest(dec(F.col("spend_pln") - agreed), dec(F.lit(0))))
    return billed.select("contract_id", "contract_year", "invoice_count", F.col("spend_pln").alias("billed_pln"), agreed.alias("agreed_pln"),
                         dec(excess).alias("excess_pln"), "unconverted_count")
