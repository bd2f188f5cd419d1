"""Write-path jobs: idempotent reruns, all-or-nothing batches, round trips and invariants."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as Dec

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens import schemas
from costlens.plans.batch_log import append_batches
from costlens.plans import governance, maintenance
from costlens.sources import csv as csv_exchange
from costlens.sources.tables import SchemaMismatchError, open_tables, read_table
from tests.rows import D, frame, tables

TS = dt.datetime(2026, 1, 2, 6, 0)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_ignore_keeps_stored_rows_and_is_idempotent(spark, scratch):
    stored = frame(spark, "invoices", [{"invoice_id": 1, "status": "Paid"}, {"invoice_id": 1, "status": "Paid"}])
    feed = frame(spark, "invoice_feed", [
        {"invoice_id": 1, "batch_id": 1, "received_at": TS, "status": "Pending"},
        {"invoice_id": 2, "batch_id": 2, "received_at": TS, "status": "Pending"},
        {"invoice_id": 2, "batch_id": 1, "received_at": TS, "status": "Overdue"},
    ])
    first = maintenance.insert_ignore(stored, feed, os.path.join(scratch, "v1"))
    assert {(r["invoice_id"], r["status"]) for r in first.collect()} == {(1, "Paid"), (2, "Overdue")}
    again = maintenance.insert_ignore(first, feed, os.path.join(scratch, "v2"))
    assert rows_of(again) == rows_of(first)
    with pytest.raises(Exception):
        maintenance.insert_ignore(stored, feed, os.path.join(scratch, "v1"))
    assert rows_of(spark.read.parquet(os.path.join(scratch, "v1"))) == rows_of(first)


def test_insert_strict_rejects_whole_batches(spark, scratch):
    stored = frame(spark, "invoices", [{"invoice_id": 1}])
    feed = frame(spark, "invoice_feed", [
        {"invoice_id": 5, "batch_id": 1, "received_at": TS},
        {"invoice_id": 6, "batch_id": 2, "received_at": TS},
        {"invoice_id": 6, "batch_id": 2, "received_at": TS},
        {"invoice_id": 1, "batch_id": 3, "received_at": TS},
        {"invoice_id": 7, "batch_id": 3, "received_at": TS},
    ])
    target = os.path.join(scratch, "invoices.parquet")
    verdict = by_batch = {r["batch_id"]: r for r in maintenance.insert_strict(stored, feed, target).collect()}
    assert [(verdict[b]["batch_rows"], verdict[b]["conflicting_keys"], verdict[b]["accepted"])
            for b in (1, 2, 3)] == [(1, 0, True), (2, 1, False), (2, 1, False)]
    assert by_batch and [r["invoice_id"] for r in spark.read.parquet(target).collect()] == [5]


def test_merge_takes_newest_version_in_any_delivery_order(spark, scratch):
    stored = frame(spark, "invoices", [{"invoice_id": 1, "status": "Pending", "amount_gross": Dec("1.00")}])
    versions = [
        {"invoice_id": 1, "batch_id": 2, "received_at": TS, "status": "Paid", "amount_gross": Dec("1.00")},
        {"invoice_id": 1, "batch_id": 1, "received_at": TS, "status": "Overdue", "amount_gross": Dec("1.00")},
        {"invoice_id": 2, "batch_id": 1, "received_at": TS, "status": "Pending", "amount_gross": Dec("2.00")},
    ]
    a = maintenance.merge_invoice_feed(stored, frame(spark, "invoice_feed", versions), os.path.join(scratch, "a"))
    b = maintenance.merge_invoice_feed(stored, frame(spark, "invoice_feed", versions[::-1] + versions),
                                       os.path.join(scratch, "b"))
    assert {(r["invoice_id"], r["status"]) for r in a.collect()} == {(1, "Paid"), (2, "Pending")}
    assert rows_of(a) == rows_of(b)


def test_shift_dates_clamps_leap_day_and_composes(spark, scratch):
    t = tables(spark, invoices=[{"invoice_id": 1, "invoice_date": D(2024, 2, 29), "due_date": None}])
    once = maintenance.shift_dates(t, os.path.join(scratch, "one"), 5).collect()[0]
    assert (once["invoice_date"], once["due_date"]) == (D(2029, 2, 28), None)
    twice = maintenance.shift_dates(open_tables(spark, os.path.join(scratch, "one")), os.path.join(scratch, "two"), 5)
    direct = maintenance.shift_dates(t, os.path.join(scratch, "ten"), 10)
    assert rows_of(twice) == rows_of(direct)


def test_append_rows_fills_omitted_columns(spark, scratch):
    root = os.path.join(scratch, "wh")
    frame(spark, "invoices", [{"invoice_id": 1, "currency": "EUR", "is_capex": 1}]).write.parquet(
        os.path.join(root, "invoices.parquet"))
    batch = frame(spark, "invoices", [{"invoice_id": 2}]).drop("currency", "is_capex")
    out = {r["invoice_id"]: (r["currency"], r["is_capex"]) for r in maintenance.append_rows(spark, root, batch).collect()}
    assert out == {1: ("EUR", 1), 2: ("PLN", 0)}


def test_csv_round_trip_with_awkward_text(spark, scratch):
    # Made-up product names with separators, quotes, line breaks and the text NULL.
    names = ['plain', 'comma, inside', 'quote " inside', 'line\r\nbreak', '', 'NULL', None]
    lic = [{"license_id": i, "vendor_id": 1, "cost_center_id": 1, "product_name": n,
            "unit_price_monthly": Dec("1.50"), "renewal_date": D(2026, 1, 31)} for i, n in enumerate(names)]
    t = tables(spark, software_licenses=lic)
    counts = {r["table_name"]: r["rows_written"] for r in csv_exchange.export_csv(t, scratch, ["software_licenses"]).collect()}
    assert counts == {"software_licenses": len(names)}
    back = {r["license_id"]: r for r in csv_exchange.import_csv(spark, scratch).collect()}
    assert [back[i]["product_name"] for i in range(len(names))] == names[:5] + [None, None]
    assert back[0]["unit_price_monthly"] == Dec("1.50") and back[0]["renewal_date"] == D(2026, 1, 31)
    raw = b"".join(open(os.path.join(scratch, "software_licenses.csv", f), "rb").read()
                   for f in os.listdir(os.path.join(scratch, "software_licenses.csv")) if f.endswith(".csv"))
    assert raw.startswith(b"license_id,vendor_id,") and b"\r\n" in raw and b",NULL," in raw


def test_usage_extract_under_its_plural_file_name_imports(spark, scratch):
    with open(os.path.join(scratch, "licenses_usage_log.csv"), "w", newline="") as f:
        f.write(",".join(schemas.LICENSE_USAGE_LOG.fieldNames()) + "\r\n")
        f.write("7,3,2025-02-01,5,10,50.00\r\n8,3,NULL,NULL,10,NULL\r\n")
    rows = csv_exchange.import_csv(spark, scratch, "license_usage_log").orderBy("log_id").collect()
    assert [(r["log_id"], r["snapshot_date"], r["utilization_pct"]) for r in rows] == [
        (7, dt.date(2025, 2, 1), Dec("50.00")), (8, None, None)]
    with pytest.raises(Exception):
        csv_exchange.import_csv(spark, scratch, "contracts").collect()


def test_import_fails_on_malformed_line(spark, scratch):
    folder = os.path.join(scratch, "software_licenses.csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write(",".join(schemas.SOFTWARE_LICENSES.fieldNames()) + "\r\nnot-a-number,1,1\r\n")
    with pytest.raises(Exception):
        csv_exchange.import_csv(spark, scratch).collect()


def test_load_fails_on_schema_mismatch(spark, scratch):
    frame(spark, "cost_centers", [{"cost_center_id": 1}]).withColumn(
        "is_active", F.lit("yes")).write.parquet(os.path.join(scratch, "cost_centers.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch, "cost_centers")


def test_rewritten_table_is_checked_and_counted_again(spark, scratch):
    location = os.path.join(scratch, "cost_centers.parquet")
    good = frame(spark, "cost_centers", [
        {"cost_center_id": 1, "department_name": "IT", "annual_budget": Dec("10.00")},
    ])
    good.write.parquet(location)
    assert open_tables(spark, scratch).row_count("cost_centers") == 1
    good.unionByName(good.withColumn("cost_center_id", F.lit(2).cast("bigint"))).write.mode(
        "overwrite").parquet(location)
    assert open_tables(spark, scratch).row_count("cost_centers") == 2
    good.withColumn("is_active", F.lit("yes")).write.mode("overwrite").parquet(location)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch, "cost_centers")


def test_ingest_fail_mode_is_all_or_nothing_per_batch(spark, scratch):
    centers = frame(spark, "cost_centers", [{"cost_center_id": 1, "department_name": "A",
                                             "annual_budget": Dec("1"), "is_active": 1}])
    feed = frame(spark, "invoice_feed", [
        {"invoice_id": 1, "batch_id": 1, "received_at": TS, "cost_center_id": 1},
        {"invoice_id": 2, "batch_id": 2, "received_at": TS, "cost_center_id": 1},
        {"invoice_id": 3, "batch_id": 2, "received_at": TS, "cost_center_id": 9},
        {"invoice_id": 4, "batch_id": 3, "received_at": TS, "cost_center_id": 1},
    ])
    with pytest.raises(governance.InvoiceRejectedError, match="UNKNOWN_COST_CENTER"):
        governance.ingest_invoices(feed, centers, scratch, "fail", 1)
    assert [r["invoice_id"] for r in read_table(spark, scratch, "invoices").collect()] == [1]
    other = os.path.join(scratch, "q")
    out = {r["batch_id"]: tuple(r)[1:] for r in governance.ingest_invoices(feed, centers, other, "quarantine", 1).collect()}
    assert out == {1: (1, 1, 0), 2: (2, 1, 1), 3: (1, 1, 0)}
    assert read_table(spark, other, "invoices").count() == 3


def test_an_invoice_delivered_unchanged_again_is_added_once_more_and_a_repeated_run_adds_nothing(spark, scratch):
    centers = frame(spark, "cost_centers", [{"cost_center_id": 1, "is_active": 1}])
    row = {"invoice_id": 1, "received_at": TS, "cost_center_id": 1}
    for batches, stored in ([1], 1), ([1, 2], 2), ([1, 2], 2), ([1, 2, None], 3), ([1, 2, None], 3):
        feed = frame(spark, "invoice_feed", [{**row, "batch_id": b} for b in batches])
        governance.ingest_invoices(feed, centers, scratch)
        assert read_table(spark, scratch, "invoices").count() == stored


def test_an_interrupted_run_is_completed_by_the_next(spark, scratch):
    rows = spark.createDataFrame([(b, k % 2) for b in (1, 2) for k in range(4)], "batch_id long, x int")
    fails = rows.withColumn("x", F.raise_error(F.lit("lost")).cast("int"))
    append_batches({f"{scratch}/a": (rows.filter("batch_id = 1"), ["x"])}, f"{scratch}/log")
    with pytest.raises(Exception, match="lost"):
        append_batches({f"{scratch}/a": (rows, ["x"]), f"{scratch}/b": (fails, ["x"])}, f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/a").count() == 8
    for _ in range(2):
        append_batches({f"{scratch}/a": (rows, ["x"]), f"{scratch}/b": (rows, ["x"])}, f"{scratch}/log")
        assert (spark.read.parquet(f"{scratch}/a").count(), spark.read.parquet(f"{scratch}/b").count()) == (8, 4)


def test_a_part_without_a_column_fails_in_a_store_that_only_spark_reads(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.parts.link./in", f"file://{scratch}")
    good = frame(spark, "cost_centers", [{"cost_center_id": 1}])
    good.write.parquet(f"{scratch}/cost_centers.parquet")
    assert read_table(spark, "viewfs://parts/in", "cost_centers").count() == 1
    good.drop("is_active").write.mode("append").parquet(f"{scratch}/cost_centers.parquet")
    with pytest.raises(SchemaMismatchError, match="is_active"):
        read_table(spark, "viewfs://parts/in", "cost_centers")


def test_warehouse_build_accounts_for_every_row_and_reruns_identically(spark, sf0001, scratch):
    t = open_tables(spark, sf0001)
    counts = {r["table_name"]: r for r in maintenance.warehouse_build(t, scratch).collect()}
    for name, r in counts.items():
        distinct = t.table(name).distinct().count()
        assert r["rows_written"] + r["rows_quarantined"] == distinct, name
        assert r["rows_read"] == t.table(name).count()
    clean = spark.read.parquet(os.path.join(scratch, "clean", "invoices.parquet"))
    assert clean.count() == clean.select("invoice_id").distinct().count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine", "contracts.parquet"))
    assert quarantined.filter(F.size("rules") == 0).count() == 0
    before = rows_of(clean)
    maintenance.warehouse_build(open_tables(spark, sf0001), scratch).collect()
    assert rows_of(spark.read.parquet(os.path.join(scratch, "clean", "invoices.parquet"))) == before


def test_report_pack_writes_every_report_once_per_date(spark, sf0001, scratch):
    from costlens.plans import publishing

    t = open_tables(spark, sf0001)
    first = {r["report_name"]: r["row_count"]
             for r in publishing.publish_report_pack(t, scratch).collect()}
    assert len(first) == 30
    reports = publishing.report_pack(open_tables(spark, sf0001))
    assert set(first) == set(reports)
    for name, df in reports.items():
        assert first[name] == df.count(), name
        assert os.path.isdir(os.path.join(scratch, "as_of=2025-12-31", name))
    again = {r["report_name"]: r["row_count"]
             for r in publishing.publish_report_pack(open_tables(spark, sf0001), scratch).collect()}
    assert again == first
