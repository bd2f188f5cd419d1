"""Runnable jobs: one function per report, taking a session and a table root.

Each job opens the tables stored under ``path`` with their declared
schemas and returns the report as a lazy DataFrame; nothing is
collected. Parameters default to the values the reports are defined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.common import DEFAULT_AS_OF
from costlens.operators import (analytics, category_prediction, cloud, cloud_planning, commitments, currency,
                                hardware, licenses, procurement, product_sets, profiling, reports, spend, validation)
from costlens.operators import contract_suggestions as suggestions
from costlens.operators import duplicate_payments as payments
from costlens.operators import misspelt_suppliers as misspellings
from costlens.plans import dashboard, governance, maintenance, publishing, spend_tables, version_log
from costlens.plans import spend_cube as cubes
from costlens.plans.workspace import new_run_dir
from costlens.sources import csv as csv_exchange
from costlens.sources.tables import Tables, open_tables, read_table, table_location
from costlens.streaming import ingest as stream_ingest
from costlens.streaming import silence
from costlens.streaming import spend as stream_spend
from costlens.streaming.feed import feed_source


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return profiling.table_row_counts(open_tables(spark, path))


def load_tables(spark: SparkSession, path: str) -> DataFrame:
    return profiling.load_tables(open_tables(spark, path))


def invoice_summary(spark: SparkSession, path: str) -> DataFrame:
    return profiling.invoice_summary(open_tables(spark, path))


def top_vendors(spark: SparkSession, path: str, n: int = 15) -> DataFrame:
    return profiling.top_vendors(open_tables(spark, path), n)


def license_avg_utilization(spark: SparkSession, path: str, below: float = 80) -> DataFrame:
    return profiling.license_avg_utilization(open_tables(spark, path), below)


def warranty_status(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    return profiling.warranty_status(open_tables(spark, path), as_of, days)


def category_crosstab(spark: SparkSession, path: str) -> DataFrame:
    return profiling.category_crosstab(open_tables(spark, path))


def spend_by_year(spark: SparkSession, path: str) -> DataFrame:
    return profiling.spend_by_year(open_tables(spark, path))


def spend_by_category(spark: SparkSession, path: str) -> DataFrame:
    return profiling.spend_by_category(open_tables(spark, path))


def spend_by_currency(spark: SparkSession, path: str) -> DataFrame:
    return profiling.spend_by_currency(open_tables(spark, path))


def cloud_chargeback(spark: SparkSession, path: str) -> DataFrame:
    return currency.cloud_chargeback(open_tables(spark, path))


def duplicate_payments(spark: SparkSession, path: str, window_days: int = 20) -> DataFrame:
    return payments.duplicate_payments(open_tables(spark, path), window_days)


def master_spend(spark: SparkSession, path: str) -> DataFrame:
    return spend.master_spend(open_tables(spark, path))


def category_mismatches(spark: SparkSession, path: str) -> DataFrame:
    return spend.category_mismatches(open_tables(spark, path))


def reviewed_spend(spark: SparkSession, path: str) -> DataFrame:
    return spend.reviewed_spend(open_tables(spark, path))


def _taxonomy(spark: SparkSession, name: str) -> tuple[DataFrame, int]:
    rows = {"current": spend.TAXONOMY, "reference": spend.REFERENCE_TAXONOMY}[name]
    return spend.taxonomy_table(spark, rows), len(rows)


def classified_spend(spark: SparkSession, path: str, taxonomy: str = "current") -> DataFrame:
    """``taxonomy``: the mapping in use (``current``) or the six-row lookup table (``reference``)."""
    return spend.classified_spend(open_tables(spark, path), *_taxonomy(spark, taxonomy))


def spend_by_tower(spark: SparkSession, path: str, taxonomy: str = "current") -> DataFrame:
    return spend.spend_by_tower(open_tables(spark, path), *_taxonomy(spark, taxonomy))


def shadow_it_vendors(spark: SparkSession, path: str) -> DataFrame:
    return spend.shadow_it_vendors(open_tables(spark, path))


def shadow_it_spend(spark: SparkSession, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    return spend.shadow_it_spend(open_tables(spark, path), tuple(by))


def shadow_it_invoices(spark: SparkSession, path: str) -> DataFrame:
    return spend.shadow_it_invoices(open_tables(spark, path))


def capex_opex_split(spark: SparkSession, path: str) -> DataFrame:
    return spend.capex_opex_split(open_tables(spark, path))


def warranty_refresh_plan(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    return hardware.warranty_refresh_plan(open_tables(spark, path), as_of, days)


def zombie_assets(spark: SparkSession, path: str, ratio: float = 0.5) -> DataFrame:
    return hardware.zombie_assets(open_tables(spark, path), ratio)


def offboarding_gaps(spark: SparkSession, path: str) -> DataFrame:
    return hardware.offboarding_gaps(open_tables(spark, path))


def offboarding_recovery(spark: SparkSession, path: str) -> DataFrame:
    return hardware.offboarding_recovery(open_tables(spark, path))


def assets_by_condition(spark: SparkSession, path: str) -> DataFrame:
    return hardware.assets_by_condition(open_tables(spark, path))


def assets_by(spark: SparkSession, path: str, dimension: str = "location") -> DataFrame:
    return hardware.assets_by(open_tables(spark, path), dimension)


def assets_by_category(spark: SparkSession, path: str) -> DataFrame:
    return hardware.assets_by_category(open_tables(spark, path))


def capex_dashboard(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hardware.capex_dashboard(open_tables(spark, path), as_of)


def shelfware(spark: SparkSession, path: str) -> DataFrame:
    return licenses.shelfware(open_tables(spark, path))


def overlapping_licenses(spark: SparkSession, path: str) -> DataFrame:
    return licenses.overlapping_licenses(open_tables(spark, path))


def latest_usage(spark: SparkSession, path: str) -> DataFrame:
    return licenses.latest_usage(open_tables(spark, path))


def underutilized_licenses(spark: SparkSession, path: str, below: float = 50) -> DataFrame:
    return licenses.underutilized_licenses(open_tables(spark, path), below)


def renewal_radar(spark: SparkSession, path: str, below: float = 50) -> DataFrame:
    return licenses.renewal_radar(open_tables(spark, path), below)


def peak_based_savings(spark: SparkSession, path: str, below: float = 50,
                       by: tuple[str, ...] = ()) -> DataFrame:
    return licenses.peak_based_savings(open_tables(spark, path), below, tuple(by))


def license_renewal_calendar(spark: SparkSession, path: str) -> DataFrame:
    return licenses.license_renewal_calendar(open_tables(spark, path))


def license_cost_per_seat(spark: SparkSession, path: str) -> DataFrame:
    return licenses.license_cost_per_seat(open_tables(spark, path))


def utilization_by_product(spark: SparkSession, path: str) -> DataFrame:
    return licenses.utilization_by_product(open_tables(spark, path))


def licenses_by_category(spark: SparkSession, path: str) -> DataFrame:
    return licenses.licenses_by_category(open_tables(spark, path))


def license_usage_history(spark: SparkSession, path: str) -> DataFrame:
    return licenses.license_usage_history(open_tables(spark, path))


def commitment_tracking(spark: SparkSession, path: str) -> DataFrame:
    return cloud.commitment_tracking(open_tables(spark, path))


def cloud_forecast(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF,
                   rate: str = "per_invoice") -> DataFrame:
    return cloud.cloud_forecast(open_tables(spark, path), as_of, rate)


def untagged_costs(spark: SparkSession, path: str) -> DataFrame:
    return cloud.untagged_costs(open_tables(spark, path))


def monthly_cloud_burn(spark: SparkSession, path: str) -> DataFrame:
    return cloud.monthly_cloud_burn(open_tables(spark, path))


def cloud_spend_by_department(spark: SparkSession, path: str) -> DataFrame:
    return cloud.cloud_spend_by_department(open_tables(spark, path))


def cloud_cost_trend_forecast(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cloud.cloud_cost_trend_forecast(open_tables(spark, path), as_of)


def notice_radar(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return procurement.notice_radar(open_tables(spark, path), as_of)


def contract_expiry_alerts(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return procurement.contract_expiry_alerts(open_tables(spark, path), as_of, days)


def vendor_spend_trend(spark: SparkSession, path: str) -> DataFrame:
    return procurement.vendor_spend_trend(open_tables(spark, path))


def contract_renewal_calendar(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return procurement.contract_renewal_calendar(open_tables(spark, path), as_of)


def vendor_concentration(spark: SparkSession, path: str) -> DataFrame:
    return procurement.vendor_concentration(open_tables(spark, path))


def payment_efficiency(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, early_days: int = 10) -> DataFrame:
    return procurement.payment_efficiency(open_tables(spark, path), as_of, early_days)


def preferred_vendor_spend(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    return procurement.preferred_vendor_spend(open_tables(spark, path), n)


def vendor_scorecard(spark: SparkSession, path: str, max_disputes: int = 2, max_delay: float = 10) -> DataFrame:
    return procurement.vendor_scorecard(open_tables(spark, path), max_disputes, max_delay)


def duplicate_vendor_names(spark: SparkSession, path: str) -> DataFrame:
    return procurement.duplicate_vendor_names(open_tables(spark, path))


def invoice_contract_vendor_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return procurement.invoice_contract_vendor_mismatch(open_tables(spark, path))


def budget_vs_actual(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.budget_vs_actual(open_tables(spark, path), as_of)


def savings_tracker(spark: SparkSession, path: str, below: float = 50) -> DataFrame:
    return reports.savings_tracker(open_tables(spark, path), below)


def budget_utilization(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.budget_utilization(open_tables(spark, path), as_of)


def kpi_summary(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.kpi_summary(open_tables(spark, path), as_of)


def department_scorecard(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.department_scorecard(open_tables(spark, path), as_of)


def vendor_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.vendor_profile(open_tables(spark, path))


# Integrity checks ---------------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_unique_keys(open_tables(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_foreign_keys(open_tables(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_not_null(open_tables(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return validation.check_domains(open_tables(spark, path))


# Statistics ---------------------------------------------------------------------------------

def approx_distinct_vendors_by_month(spark: SparkSession, path: str) -> DataFrame:
    return analytics.approx_distinct_vendors_by_month(open_tables(spark, path))


def spend_quantiles_by_category(spark: SparkSession, path: str) -> DataFrame:
    return analytics.spend_quantiles_by_category(open_tables(spark, path))


def invoice_amount_outliers(spark: SparkSession, path: str, factor: float = 10,
                            min_invoices: int = 5) -> DataFrame:
    return analytics.invoice_amount_outliers(open_tables(spark, path), factor, min_invoices)


def payment_delay_prediction(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.payment_delay_prediction(open_tables(spark, path), as_of=as_of)


def contract_suggestions(spark: SparkSession, path: str) -> DataFrame:
    return suggestions.contract_suggestions(open_tables(spark, path))


def products_held_together(spark: SparkSession, path: str, min_support: float = 0.05,
                           min_confidence: float = 0.5) -> DataFrame:
    return product_sets.products_held_together(open_tables(spark, path), min_support, min_confidence)


def misspelt_suppliers(spark: SparkSession, path: str) -> DataFrame:
    return misspellings.misspelt_suppliers(open_tables(spark, path))


def cloud_cost_shifts(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cloud_planning.cloud_cost_shifts(open_tables(spark, path), as_of)


def cloud_commitment_sizing(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, discount: float = 0.3) -> DataFrame:
    return cloud_planning.cloud_commitment_sizing(open_tables(spark, path), as_of, discount)


def device_retirement_curve(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hardware.device_retirement_curve(open_tables(spark, path), as_of)


def next_year_commitments(spark: SparkSession, path: str, plan_year: int = 2026) -> DataFrame:
    return commitments.next_year_commitments(open_tables(spark, path), plan_year)


def license_compliance(spark: SparkSession, path: str) -> DataFrame:
    return commitments.license_compliance(open_tables(spark, path))


def contract_billing_check(spark: SparkSession, path: str) -> DataFrame:
    return commitments.contract_billing_check(open_tables(spark, path))


# Write path: each job writes under ``target`` (default: a new folder under the
# session's shared checkpoint folder) and returns what it wrote, read back.

def _target(spark: SparkSession, job: str, target: str | None) -> str:
    return target or new_run_dir(spark, job)


def _new_version(t: Tables, job: str) -> str:
    """A new folder that starts with a copy of the stored invoices, for jobs that add to them."""
    root = new_run_dir(t.spark, job)
    t.invoices.write.parquet(table_location(root, "invoices"))
    return root


def validate_invoices(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return governance.validate_invoices(
        t.invoice_feed, t.cost_centers, t.row_count("cost_centers")
    ).select("invoice_id", "batch_id", "received_at", "reject_reason", "department_name")


def ingest_invoices(spark: SparkSession, path: str, on_error: str = "quarantine",
                    target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    return governance.ingest_invoices(
        t.invoice_feed, t.cost_centers, target or _new_version(t, "ingest_invoices"), on_error,
        t.row_count("cost_centers"),
    )


def insert_ignore(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    out = table_location(_target(spark, "insert_ignore", target), "invoices")
    return maintenance.insert_ignore(t.invoices, t.invoice_feed, out)


def insert_strict(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    out = table_location(target or _new_version(t, "insert_strict"), "invoices")
    return maintenance.insert_strict(t.invoices, t.invoice_feed, out, t.row_count("invoice_feed"))


def merge_invoice_feed(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    out = table_location(_target(spark, "merge_invoice_feed", target), "invoices")
    return maintenance.merge_invoice_feed(t.invoices, t.invoice_feed, out)


def shift_dates(spark: SparkSession, path: str, years: int = 5,
                target: str | None = None) -> DataFrame:
    return maintenance.shift_dates(open_tables(spark, path), _target(spark, "shift_dates", target),
                                   years)


def warehouse_build(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return maintenance.warehouse_build(open_tables(spark, path),
                                       _target(spark, "warehouse_build", target))


def export_csv(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return csv_exchange.export_csv(open_tables(spark, path), _target(spark, "export_csv", target))


def register_views(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return publishing.register_views(open_tables(spark, path), as_of)


def publish_report_pack(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF,
                        target: str | None = None) -> DataFrame:
    return publishing.publish_report_pack(open_tables(spark, path),
                                          _target(spark, "publish_report_pack", target), as_of)


def fx_normalized_spend(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return spend_tables.publish_pln_spend(open_tables(spark, path), _target(spark, "fx_normalized_spend", target))


def taxonomy_table(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    lookup = table_location(_target(spark, "taxonomy_table", target), "it_taxonomy")
    return spend_tables.taxonomy_coverage(t, spend_tables.load_taxonomy(t, lookup))


def consolidate_vendors(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return spend_tables.consolidate_vendors(open_tables(spark, path), _target(spark, "consolidate_vendors", target))


def nightly_spend_refresh(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return spend_tables.nightly_spend_refresh(open_tables(spark, path), _target(spark, "nightly_spend_refresh", target))


def dashboard_model(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    return dashboard.dashboard_model(open_tables(spark, path), _target(spark, "dashboard_model", target))


def license_reharvest_plan(spark: SparkSession, path: str, idle_days: int = 30,
                           target: str | None = None) -> DataFrame:
    """Writes the list of seats to reclaim and returns the plan per license."""
    t = open_tables(spark, path)
    out = table_location(_target(spark, "license_reharvest_plan", target), "seats_to_reclaim")
    licenses.seats_to_reclaim(t, idle_days).write.parquet(out)
    return licenses.license_reharvest_plan(t, spark.read.parquet(out))


def predict_invoice_category(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Also writes ``category_accuracy``, measured on withheld examples."""
    return category_prediction.predict_invoice_category(open_tables(spark, path), _target(spark, "predict_invoice_category", target))


def invoice_version_log(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    out = table_location(_target(spark, "invoice_version_log", target), "invoice_version_log")
    return version_log.update_version_log(open_tables(spark, path), out)


def spend_cube(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    out = table_location(_target(spark, "spend_cube", target), "spend_cube")
    return cubes.spend_cube(open_tables(spark, path), out)


# Streams over the invoice feed: the feed stored under ``path`` (a file or a folder) is read as a
# stream, processed to the end of what is available, and the final result returned.

def _feed(spark: SparkSession, path: str) -> tuple[str, str | None]:
    return feed_source(spark, table_location(path, "invoice_feed"))


def ingest_invoice_stream(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    t = open_tables(spark, path)
    root = _target(spark, "ingest_invoice_stream", target)
    folder, only = _feed(spark, path)
    return stream_ingest.ingest_invoice_stream(
        spark, folder, lambda: read_table(spark, path, "cost_centers", verify=False),
        f"{root}/out", f"{root}/checkpoint", only, t.row_count("cost_centers"),
    )


def stream_spend_by_cost_center(spark: SparkSession, path: str,
                                target: str | None = None) -> DataFrame:
    root = _target(spark, "stream_spend_by_cost_center", target)
    folder, only = _feed(spark, path)
    return stream_spend.stream_spend_by_cost_center(
        spark, folder, f"{root}/out", f"{root}/checkpoint", only)


def late_invoice_arrivals(spark: SparkSession, path: str, max_lag_days: int = 30,
                          target: str | None = None) -> DataFrame:
    root = _target(spark, "late_invoice_arrivals", target)
    folder, only = _feed(spark, path)
    return stream_spend.late_invoice_arrivals(
        spark, folder, f"{root}/out", f"{root}/checkpoint", max_lag_days, only)


def daily_feed_volume(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    root = _target(spark, "daily_feed_volume", target)
    folder, only = _feed(spark, path)
    return stream_spend.daily_feed_volume(spark, folder, f"{root}/out", f"{root}/checkpoint",
                                          only)


def stopped_deliveries(spark: SparkSession, path: str, silence_days: int = 30, target: str | None = None) -> DataFrame:
    root = _target(spark, "stopped_deliveries", target)
    folder, only = _feed(spark, path)
    return silence.stopped_deliveries(spark, open_tables(spark, path).invoice_feed, folder, f"{root}/out", f"{root}/checkpoint",
                                      silence_days, only)
