"""The invoice change log, the stored cube and the silence alerts: what is written, and running again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlens import jobs
from costlens.plans import maintenance, spend_cube, version_log
from costlens.sources.tables import open_tables
from costlens.streaming import silence
from tests.rows import frame, tables


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_log_rebuilds_the_table_and_grows_only_by_what_is_new(spark, sf0001, scratch):
    t = open_tables(spark, sf0001)
    early = t.invoice_feed.filter("received_at < '2026-03-10 12:00'")
    first = open_tables(spark, sf0001)
    first._frames["invoice_feed"] = early
    location = f"{scratch}/log"
    version_log.update_version_log(first, location)
    log = version_log.update_version_log(t, location)
    assert _same(log, version_log.invoice_changes(t))
    entries = spark.read.parquet(location).count()
    version_log.update_version_log(t, location)
    assert spark.read.parquet(location).count() == entries
    assert _same(version_log.invoices_as_of(t, log, "2026-01-01"), t.invoices)
    for day, feed in (("2026-03-09", early.filter("received_at < '2026-03-10'")), ("2026-06-30", t.invoice_feed)):
        rebuilt = version_log.invoices_as_of(t, log, day)
        merged = maintenance.merge_invoice_feed(t.invoices, feed, f"{scratch}/{day}")
        ids = feed.select("invoice_id")
        assert _same(rebuilt.join(ids, "invoice_id", "left_semi"), merged.join(ids, "invoice_id", "left_semi"))
        assert _same(rebuilt.join(ids, "invoice_id", "left_anti"), t.invoices.join(ids, "invoice_id", "left_anti"))


def test_contradictory_deliveries_leave_no_trace_and_repeats_are_replaced(spark):
    at = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)
    feed = [{"invoice_id": 1, "batch_id": 1, "received_at": at, "status": s} for s in ("Paid", "Paid", None)]
    feed += [{"invoice_id": 2, "batch_id": 1, "received_at": at, "status": "Paid"}]
    t = tables(spark, invoices=[{"invoice_id": 1}, {"invoice_id": 2, "status": "Paid"}, {"invoice_id": 2, "status": "Paid"}], invoice_feed=feed)
    found = [(r["invoice_id"], r["status"], r["copies_change"]) for r in version_log.invoice_changes(t).collect()]
    assert found == [(2, "Paid", -1)]


def test_supplier_counts_of_two_years_combine(spark, sf001, scratch):
    t = open_tables(spark, sf001)
    jobs.spend_cube(spark, sf001, scratch)
    years = spark.read.parquet(f"{scratch}/spend_cube.parquet").filter("filters = 'invoice_year' and invoice_year in (2023, 2024)")
    found = spend_cube.combined(years).first()
    asked = t.invoices.distinct().filter(F.year("invoice_date").isin(2023, 2024))
    assert found["invoice_count"] == asked.count()
    assert found["vendor_count"] == pytest.approx(asked.select("vendor_id").distinct().count(), rel=0.1)


def test_silences_are_the_same_whatever_the_restarts(spark, scratch):
    def deliveries(*days):
        rows = [{"invoice_id": 1, "batch_id": 1, "vendor_id": v, "received_at": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)} for v, d in days]
        frame(spark, "invoice_feed", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

    found = []
    for batch in ([(1, 0), (2, 0), (2, 0), (None, 3)], [(2, 30), (1, 1), (3, 31)], [(2, 61.5), (3, 61.5)], [(1, 99.5), (3, 99)]):
        deliveries(*batch)
        feed = spark.read.parquet(f"{scratch}/feed")
        alerts = silence.stopped_deliveries(spark, feed, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint")
        found.append(sorted((r["vendor_id"], (r["alert_at"] - r["last_received_at"]).days, r["last_received_at"].timetuple().tm_yday) for r in alerts.collect()))
    once = silence.stopped_deliveries(spark, feed, f"{scratch}/feed", f"{scratch}/once", f"{scratch}/checkpoint-once")
    assert _same(once, alerts)
    assert found[1] == [] and found[-1] == [(1, 30, 2), (2, 30, 31), (2, 30, 62), (3, 30, 32), (3, 30, 62)]
    raised = spark.read.parquet(f"{scratch}/out/alerts").count()
    assert 0 < raised <= len(found[-1])
