"""Branch-by-branch checks on small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from costlens.operators import ( licenses,
                                validation)
from costlens.plans import governance
from tests.rows import D, frame, tables

AS_OF = D(2025, 12, 31)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_shelfware_waste_by_license_type(spark):
    t = tables(
        spark,
        vendor_accounts=[{"vendor_id": 1, "vendor_name": "V"}],
        software_licenses=[
            {"license_id": 1, "vendor_id": 1, "cost_center_id": 1, "is_active": 1, "license_type": "Enterprise",
             "seats_purchased": 5, "seats_used": 1, "unit_price_monthly": Dec("9.00")},
            {"license_id": 2, "vendor_id": 1, "cost_center_id": 1, "is_active": 1, "license_type": "Per-Seat",
             "seats_purchased": 5, "seats_used": 1, "unit_price_monthly": None},
            {"license_id": 3, "vendor_id": 1, "cost_center_id": 1, "is_active": 1, "license_type": "Per-Seat",
             "seats_purchased": 5, "seats_used": 2, "unit_price_monthly": Dec("2.50")},
        ],
    )
    waste = {r["license_id"]: r["monthly_waste"] for r in licenses.shelfware(t).collect()}
    assert waste == {1: Dec("0.00"), 2: None, 3: Dec("7.50")}


def test_overlapping_pairs_once_per_pair(spark):
    t = tables(
        spark,
        vendor_accounts=[{"vendor_id": 1, "vendor_name": "A"}, {"vendor_id": 2, "vendor_name": "B"}],
        software_licenses=[
            {"license_id": i, "vendor_id": v, "cost_center_id": 1, "is_active": 1, "category": "CRM",
             "annual_cost": Dec("1.00")}
            for i, v in [(1, 1), (2, 1), (3, 2)]
        ] + [{"license_id": 4, "vendor_id": 2, "cost_center_id": 1, "is_active": 1, "category": None}],
    )
    pairs = {(r["license_id_a"], r["license_id_b"]) for r in licenses.overlapping_licenses(t, block=2).collect()}
    assert pairs == {(1, 3), (2, 3)}


def test_overlapping_pairs_of_one_category_come_from_several_tasks(spark):
    t = tables(
        spark,
        vendor_accounts=[{"vendor_id": i, "vendor_name": f"V{i}"} for i in range(40)],
        software_licenses=[{"license_id": i, "vendor_id": i, "cost_center_id": 1, "is_active": 1, "category": "CRM",
                            "annual_cost": Dec("1.00")} for i in range(40)],
    )
    rows = licenses.overlapping_licenses(t, block=5).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["license_id_a"], r["license_id_b"]) for r in rows) == [(a, b) for a in range(40) for b in range(a + 1, 40)]
    assert len({r["task"] for r in rows}) > 4


def test_latest_snapshot_then_threshold_and_peak_savings(spark):
    lic = [{"license_id": i, "vendor_id": 1, "cost_center_id": 1, "is_active": 1,
            "annual_cost": Dec("1000.00")} for i in (1, 2, 3)]
    usage = [
        {"log_id": 1, "license_id": 1, "snapshot_date": D(2025, 1, 1), "utilization_pct": Dec("90.00")},
        {"log_id": 2, "license_id": 1, "snapshot_date": D(2025, 2, 1), "utilization_pct": Dec("40.00")},
        {"log_id": 3, "license_id": 2, "snapshot_date": D(2025, 1, 1), "utilization_pct": Dec("40.00")},
        {"log_id": 4, "license_id": 2, "snapshot_date": D(2025, 2, 1), "utilization_pct": Dec("50.00")},
        {"log_id": 6, "license_id": 9, "snapshot_date": D(2025, 3, 1), "utilization_pct": Dec("10.00")},
        {"log_id": 5, "license_id": 9, "snapshot_date": D(2025, 3, 1), "utilization_pct": Dec("20.00")},
        {"log_id": 7, "license_id": 9, "snapshot_date": None, "utilization_pct": Dec("30.00")},
    ]
    t = tables(spark, software_licenses=lic, license_usage_log=usage,
               vendor_accounts=[{"vendor_id": 1, "vendor_name": "V"}])
    radar = {r["license_id"]: r["potential_saving"] for r in licenses.renewal_radar(t).collect()}
    assert radar == {1: Dec("600.00")}
    latest = by(licenses.latest_usage(t), "license_id")
    assert latest[9]["log_id"] == 6
    peak = licenses.peak_based_savings(t).collect()[0]
    assert (peak["qualifying_licenses"], peak["total_saving"], peak["no_snapshot_licenses"],
            peak["no_snapshot_saving"]) == (1, Dec("1000.00"), 1, Dec("1000.00"))


def test_license_renewal_calendar_months(spark):
    def lic(i, renewal, cost, purchased, used, active=1):
        return {"license_id": i, "vendor_id": 1, "cost_center_id": 1, "is_active": active,
                "renewal_date": renewal, "annual_cost": None if cost is None else Dec(cost),
                "seats_purchased": purchased, "seats_used": used}

    t = tables(spark, software_licenses=[
        lic(1, D(2026, 3, 1), "100.00", 10, 4),
        lic(2, D(2026, 3, 31), None, 5, 9),
        lic(3, D(2026, 4, 15), "7.00", None, 2),
        lic(4, D(2026, 3, 10), "50.00", 10, 0, active=0),
        lic(5, None, "9.00", 10, 0),
    ])
    months = {r["month_start"]: (r["license_count"], r["annual_cost"], r["unused_seats"])
              for r in licenses.license_renewal_calendar(t).collect()}
    assert months == {D(2026, 3, 1): (2, Dec("100.00"), 6), D(2026, 4, 1): (1, Dec("7.00"), 0)}


def test_cost_per_seat_rounding_and_missing_seats(spark):
    lic = [
        {"license_id": 1, "vendor_id": 1, "cost_center_id": 1, "is_active": 1,
         "annual_cost": Dec("0.05"), "seats_purchased": 2},
        {"license_id": 2, "vendor_id": 1, "cost_center_id": 1, "is_active": 1,
         "annual_cost": Dec("100.00"), "seats_purchased": 0},
        {"license_id": 3, "vendor_id": 1, "cost_center_id": 1, "is_active": 1,
         "annual_cost": None, "seats_purchased": 4},
        {"license_id": 4, "vendor_id": 1, "cost_center_id": 1, "is_active": 0,
         "annual_cost": Dec("9.00"), "seats_purchased": 4},
    ]
    usage = [
        {"log_id": 1, "license_id": 1, "snapshot_date": D(2025, 1, 1), "seats_active": 3},
        {"log_id": 2, "license_id": 1, "snapshot_date": D(2025, 2, 1), "seats_active": 1},
        {"log_id": 3, "license_id": 2, "snapshot_date": D(2025, 2, 1), "seats_active": 0},
    ]
    t = tables(spark, software_licenses=lic, license_usage_log=usage)
    rows = by(licenses.license_cost_per_seat(t), "license_id")
    assert set(rows) == {1, 2, 3}
    assert (rows[1]["cost_per_purchased_seat"], rows[1]["cost_per_active_seat"],
            rows[1]["latest_snapshot"]) == (Dec("0.03"), Dec("0.05"), D(2025, 2, 1))
    assert rows[2]["cost_per_purchased_seat"] is None and rows[2]["cost_per_active_seat"] is None
    assert rows[3]["seats_active"] is None and rows[3]["cost_per_purchased_seat"] is None


def test_usage_history_across_years_and_same_day(spark):
    usage = [
        {"log_id": 1, "license_id": 1, "snapshot_date": D(2023, 12, 1), "seats_active": 5},
        {"log_id": 2, "license_id": 1, "snapshot_date": D(2024, 1, 1), "seats_active": 7},
        {"log_id": 3, "license_id": 1, "snapshot_date": D(2024, 1, 1), "seats_active": 8},
        {"log_id": 4, "license_id": 1, "snapshot_date": D(2026, 5, 1), "seats_active": None},
        {"log_id": 5, "license_id": 1, "snapshot_date": None, "seats_active": 1},
    ]
    t = tables(spark, license_usage_log=usage)
    rows = sorted(licenses.license_usage_history(t).collect(), key=lambda r: r["snapshot_date"])
    assert [(r["seats_active"], r["previous_seats_active"], r["seats_change"]) for r in rows] == [
        (5, None, None), (8, 5, 3), (None, 8, None)]


def test_invoice_gate_verdicts(spark):
    centers = frame(spark, "cost_centers", [
        {"cost_center_id": 2, "department_name": "Null flag", "annual_budget": Dec("1"), "is_active": None},
        {"cost_center_id": 3, "department_name": "Closed", "annual_budget": Dec("1"), "is_active": 0},
        {"cost_center_id": 4, "department_name": "Open", "annual_budget": Dec("1"), "is_active": 1}])
    feed = frame(spark, "invoice_feed", [
        {"invoice_id": i, "batch_id": 1, "received_at": dt.datetime(2026, 1, 2), "cost_center_id": c}
        for i, c in enumerate([None, 1, 2, 3, 4])])
    got = by(governance.validate_invoices(feed, centers, 3), "invoice_id")
    assert [(got[i]["reject_reason"], got[i]["department_name"]) for i in range(5)] == [
        ("UNKNOWN_COST_CENTER", None), ("UNKNOWN_COST_CENTER", None), ("UNKNOWN_COST_CENTER", None),
        ("INACTIVE_COST_CENTER", "Closed"), (None, None)]


def test_integrity_checks_report_each_violation_once(spark):
    t = tables(
        spark,
        employees=[{"employee_id": 1, "email": None}, {"employee_id": 2, "email": None},
                   {"employee_id": 3, "email": "a@x"}, {"employee_id": 4, "email": "a@x"},
                   {"employee_id": 5, "email": "a@x ", "cost_center_id": 77}],
        software_licenses=[{"license_id": 1, "vendor_id": None, "cost_center_id": 1, "license_type": "per-seat",
                            "product_name": "x" * 101}],
    )
    dupes = {(r["column_name"], r["value"], r["row_count"]) for r in validation.check_unique_keys(t).collect()}
    assert dupes == {("email", "a@x", 2)}
    fks = {(r["table_name"], r["column_name"], r["row_key"], r["missing_id"])
           for r in validation.check_foreign_keys(t).collect()}
    assert ("employees", "cost_center_id", 5, 77) in fks
    nn = {(r["table_name"], r["column_name"], r["row_key"]) for r in validation.check_not_null(t).collect()}
    assert nn == {("software_licenses", "vendor_id", "1")}
    dom = {(r["column_name"], r["rule"]) for r in validation.check_domains(t).collect()}
    assert dom == {("license_type", "enum"), ("product_name", "length")}


def test_a_task_counts_few_values_of_a_unique_column_however_many_there_are(spark):
    rows = [{"employee_id": i, "email": f"{i % 999}@x"} for i in range(1000)]
    found = validation.check_unique_keys(tables(spark, employees=rows + rows[:1]), per_task=100)
    assert {tuple(r) for r in found.collect()} == {("employees", "employee_id", "0", 2), ("employees", "email", "0@x", 3)}
    assert found.rdd.getNumPartitions() >= 2 * 10


def test_defaults_fill_only_omitted_columns(spark):
    batch = frame(spark, "invoice_feed", [{"invoice_id": 1, "batch_id": 1, "currency": None}]).drop("is_capex")
    row = validation.apply_defaults(batch, "invoices").collect()[0]
    assert (row["currency"], row["is_capex"]) == (None, 0)
