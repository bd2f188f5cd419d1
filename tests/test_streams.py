"""Feed streams: restarts neither lose nor double rows, and results equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as Dec

from costlens.plans.governance import validate_invoices
from costlens.streaming import ingest
from costlens.streaming import spend as streams
from tests.rows import D, frame

T0 = dt.datetime(2026, 1, 2, 6, 0)


def feed_rows():
    """Deliveries over three hourly batches: new invoices, a later version, repeats, a late one."""
    def row(i, b, cc, amount, status="Pending", day=D(2025, 12, 1)):
        return {"invoice_id": i, "batch_id": b, "received_at": T0 + dt.timedelta(hours=b),
                "cost_center_id": cc, "amount_gross": None if amount is None else Dec(amount),
                "status": status, "invoice_date": day}
    return [
        [row(1, 0, 1, "10.00"), row(2, 0, 1, "20.00"), row(2, 0, 1, "20.00"), row(3, 0, 9, "5.00")],
        [row(1, 1, 2, "11.00", "Paid"), row(4, 1, None, None, day=D(2024, 1, 1)), row(5, 1, 1, "1.00")],
        [row(1, 2, 2, "12.00", "Paid"), row(2, 2, 1, "20.00"), row(6, 2, 3, "7.00", day=None)],
    ]


def land(spark, folder, batches):
    for b in batches:
        frame(spark, "invoice_feed", b).coalesce(1).write.mode("append").parquet(folder)


def centers(spark):
    return frame(spark, "cost_centers", [
        {"cost_center_id": 1, "department_name": "A", "annual_budget": Dec("1"), "is_active": 1},
        {"cost_center_id": 2, "department_name": "B", "annual_budget": Dec("1"), "is_active": 0},
        {"cost_center_id": 3, "department_name": "C", "annual_budget": Dec("1"), "is_active": 1}])


def test_gate_survives_restart(spark, scratch):
    source, out, ck = (os.path.join(scratch, p) for p in ("feed", "out", "ck"))
    batches = feed_rows()
    land(spark, source, batches[:2])
    q = ingest.start_invoice_gate(spark, source, lambda: centers(spark), out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    land(spark, source, batches[2:])
    ingest.start_invoice_gate(spark, source, lambda: centers(spark), out, ck).awaitTermination()
    ingest.start_invoice_gate(spark, source, lambda: centers(spark), out, ck).awaitTermination()
    got = sorted(tuple(r) for r in ingest.gate_verdicts(spark, out).collect())
    whole = frame(spark, "invoice_feed", [r for b in batches for r in b])
    want = sorted(tuple(r) for r in validate_invoices(whole, centers(spark)).select(
        "invoice_id", "batch_id", "received_at", "reject_reason").collect())
    assert got == want and len(got) == 10
    accepted = spark.read.parquet(os.path.join(out, "accepted")).count()
    assert accepted == sum(1 for r in want if r[3] is None)


def test_running_spend_counts_newest_versions_once(spark, scratch):
    source, out, ck = (os.path.join(scratch, p) for p in ("feed", "out", "ck"))
    batches = feed_rows()
    land(spark, source, batches[:1])
    streams.start_spend_by_cost_center(spark, source, out, ck).awaitTermination()
    land(spark, source, batches[1:])
    streams.start_spend_by_cost_center(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
    got = {r["cost_center_id"]: (r["invoice_count"], r["total_gross"])
           for r in streams.spend_totals(spark, out).collect()}
    assert got == {1: (2, Dec("21.00")), 2: (1, Dec("12.00")), 9: (1, Dec("5.00")),
                   None: (1, None), 3: (1, Dec("7.00"))}


def test_late_arrivals_and_daily_volume(spark, scratch):
    source = os.path.join(scratch, "feed")
    batches = feed_rows()
    land(spark, source, batches)
    late = streams.late_invoice_arrivals(spark, source, os.path.join(scratch, "late"),
                                         os.path.join(scratch, "ck1"))
    assert sorted((r["invoice_id"], r["lag_days"]) for r in late.collect()) == [
        (1, 32), (1, 32), (1, 32), (2, 32), (2, 32), (3, 32), (4, 732), (5, 32)]
    daily = streams.daily_feed_volume(spark, source, os.path.join(scratch, "daily"),
                                      os.path.join(scratch, "ck2")).collect()
    assert [(r["day_start"], r["rows_received"], r["distinct_invoices"], r["gross_received"])
            for r in daily] == [(D(2026, 1, 2), 10, 6, Dec("86.00"))]
