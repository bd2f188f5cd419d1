"""Query plans: no cartesian products or Python UDFs, filters and projections reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from costlens import jobs

REPORTS = [
    "master_spend", "classified_spend", "spend_by_tower", "top_vendors", "overlapping_licenses",
    "budget_vs_actual", "cloud_forecast", "kpi_summary", "department_scorecard", "vendor_profile",
    "vendor_concentration", "check_foreign_keys", "license_usage_history", "invoice_amount_outliers",
    "untagged_costs", "latest_usage", "payment_delay_prediction", "vendor_spend_trend",
    "contract_renewal_calendar", "license_cost_per_seat", "check_unique_keys", "check_domains",
    "check_not_null", "shadow_it_vendors", "shadow_it_invoices", "capex_dashboard", "savings_tracker",
    "vendor_scorecard", "cloud_cost_trend_forecast", "spend_quantiles_by_category",
]

# Reports whose joins against per-key tables are bounded and broadcast: none may plan a
# sort-merge join, which would shuffle the invoices by a key one vendor can dominate.
BROADCAST_ONLY = [
    "department_scorecard", "vendor_profile", "invoice_amount_outliers", "check_foreign_keys",
    "payment_delay_prediction", "kpi_summary", "master_spend", "untagged_costs",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_python(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", BROADCAST_ONLY)
def test_per_key_joins_are_broadcast(spark, sf0001, name):
    assert "SortMergeJoin" not in plan_of(getattr(jobs, name)(spark, sf0001)), name


@pytest.mark.parametrize("name", ["department_scorecard", "cloud_forecast", "budget_utilization"])
def test_year_filters_of_composite_reports_reach_the_scan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "invoice_date" in line]
    assert any("GreaterThanOrEqual(invoice_date,2025-01-01)" in line
               and "LessThan(invoice_date,2026-01-01)" in line for line in scans), name


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(jobs.budget_vs_actual(spark, sf0001))
    scan = [l for l in plan.splitlines() if "PushedFilters" in l and "invoice_date" in l]
    assert scan and "GreaterThanOrEqual(invoice_date,2025-01-01)" in scan[0] and "LessThan(invoice_date,2026-01-01)" in scan[0]


@pytest.mark.parametrize("name", ["vendor_profile", "department_scorecard", "kpi_summary",
                                  "vendor_spend_trend"])
def test_single_pass_reports_read_only_narrow_invoice_columns(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "invoice_id" in line]
    assert scans and all("description" not in line for line in scans), name


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(jobs.vendor_concentration(spark, sf0001))
    invoice_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "amount_gross" in line]
    assert invoice_scans and all("description" not in line for line in invoice_scans)
