"""Reading order of the reports: every order resolves, and rows come out in it."""

from __future__ import annotations

import pytest

from costlens import jobs
from costlens.plans.presentation import ORDER, ordered

# Report -> (column, descending) pairs that the collected rows must follow, key last.
CHECKED = {
    "budget_vs_actual": [("pct_used", True), ("cost_center_id", False)],
    "notice_radar": [("days_left", False), ("contract_id", False)],
    "shelfware": [("monthly_waste", True), ("unused_seats", True), ("license_id", False)],
    "payment_efficiency": [("days_overdue", True), ("days_to_pay", False), ("invoice_id", False)],
    "vendor_scorecard": [("credit_score", True), ("vendor_id", False)],
    "warranty_refresh_plan": [("warranty_expiry", False), ("asset_id", False)],
    "vendor_spend_trend": [("vendor_id", False), ("invoice_year", False)],
    "license_renewal_calendar": [("month_start", False)],
    "license_cost_per_seat": [("cost_per_active_seat", True), ("license_id", False)],
}


def _in_order(a, b, keys) -> bool:
    """Row ``a`` may come before row ``b``: NULLs first when ascending, last when descending."""
    for column, descending in keys:
        x, y = a[column], b[column]
        if x == y:
            continue
        if x is None or y is None:
            return (x is None) != descending
        return (x > y) if descending else (x < y)
    return True


@pytest.mark.parametrize("name", sorted(ORDER))
def test_every_order_names_a_job_and_resolves(spark, sf0001, name):
    df = ordered(name, getattr(jobs, name)(spark, sf0001))
    assert df.schema


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_rows_come_out_in_reading_order(spark, sf001, name):
    rows = ordered(name, getattr(jobs, name)(spark, sf001)).collect()
    assert len(rows) > 1
    keys = CHECKED[name]
    assert all(_in_order(a, b, keys) for a, b in zip(rows, rows[1:])), name


def test_savings_software_first_and_unordered_reports_pass_through(spark, sf0001):
    rows = ordered("savings_tracker", jobs.savings_tracker(spark, sf0001)).collect()
    assert [r["source"] for r in rows] == ["SOFTWARE", "HARDWARE"]
    plain = jobs.master_spend(spark, sf0001)
    assert ordered("master_spend", plain) is plain
