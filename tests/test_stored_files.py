"""Stored data in every shape: feeds and tables as folders of part files, bad parts, blanks, reruns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as Dec

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens import jobs, schemas
from costlens.operators import analytics
from costlens.plans import governance, maintenance
from costlens.sources import csv as csv_exchange
from costlens.sources.tables import SchemaMismatchError, open_tables, read_table
from tests.rows import D, frame, tables

TS = dt.datetime(2026, 1, 2, 6, 0)
STREAMS = ["ingest_invoice_stream", "stream_spend_by_cost_center", "late_invoice_arrivals", "daily_feed_volume"]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", STREAMS)
def test_feed_in_parts_gives_the_rows_of_one_file(spark, sf0001, scratch, name):
    for table in ("invoice_feed", "cost_centers"):
        stored = spark.read.parquet(f"{sf0001}/{table}.parquet")
        stored.repartition(3 if table == "invoice_feed" else 1).write.parquet(f"{scratch}/{table}.parquet")
    found = rows_of(getattr(jobs, name)(spark, scratch))
    assert found and found == rows_of(getattr(jobs, name)(spark, sf0001))


def test_part_without_a_column_is_refused(spark, scratch):
    path = f"{scratch}/cost_centers.parquet"
    good = frame(spark, "cost_centers", [{"cost_center_id": 1}]).coalesce(1)
    good.write.parquet(path)
    assert read_table(spark, scratch, "cost_centers").count() == 1
    good.drop("budget_owner").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="budget_owner"):
        read_table(spark, scratch, "cost_centers")


def test_file_replaced_under_its_name_is_read_anew(spark, scratch):
    path = os.path.join(scratch, "cost_centers.parquet")
    rows = frame(spark, "cost_centers", [{"cost_center_id": k} for k in range(3)]).toArrow()
    pq.write_table(rows, path)
    assert open_tables(spark, scratch).row_count("cost_centers") == 3
    pq.write_table(rows.slice(0, 2), path)
    assert open_tables(spark, scratch).row_count("cost_centers") == 2
    pq.write_table(rows.drop_columns(["budget_owner"]), path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch, "cost_centers")


def test_csv_keeps_outer_blanks(spark, scratch):
    names = [" SaaS ", "x ", " ", "", None, 'a "b", c']
    t = tables(spark, software_licenses=[{"license_id": k, "category": c} for k, c in enumerate(names)])
    csv_exchange.export_csv(t, scratch, ["software_licenses"])
    read = csv_exchange.import_csv(spark, scratch).select("license_id", "category").collect()
    assert {r.license_id: r.category for r in read} == dict(enumerate(names))


def test_date_shift_leaves_its_source_alone(spark, scratch):
    for table in schemas.SHIFTED_DATES:
        frame(spark, table, [{schemas.key_column(table): 1}]).write.parquet(f"{scratch}/{table}.parquet")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        maintenance.shift_dates(open_tables(spark, scratch), scratch)
    assert all(read_table(spark, scratch, table).count() == 1 for table in schemas.SHIFTED_DATES)


def test_repeated_inserts_add_nothing(spark, scratch):
    stored = frame(spark, "invoices", [{"invoice_id": 1, "cost_center_id": 1}])
    stored.write.parquet(f"{scratch}/invoices.parquet")
    feed = frame(spark, "invoice_feed", [{"invoice_id": k, "batch_id": k, "received_at": TS, "cost_center_id": k % 3} for k in (1, 5, 6, 7)])
    centers = frame(spark, "cost_centers", [{"cost_center_id": k, "is_active": 1} for k in (1, 2)])
    for _ in range(2):
        maintenance.insert_strict(stored, feed, f"{scratch}/invoices.parquet").collect()
        assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/invoices.parquet").select("invoice_id").collect()) == [1, 5, 6, 7]
    for _ in range(2):
        governance.ingest_invoices(feed, centers, f"{scratch}/gate").collect()
        assert spark.read.parquet(f"{scratch}/gate/invoices.parquet").count() == 3
        assert spark.read.parquet(f"{scratch}/gate/invoice_quarantine.parquet").count() == 1


def test_second_taxonomy_classifies_cloud_services(spark, scratch):
    frame(spark, "vendor_accounts", [{"vendor_id": 1}]).write.parquet(f"{scratch}/vendor_accounts.parquet")
    frame(spark, "cost_centers", [{"cost_center_id": 1}]).write.parquet(f"{scratch}/cost_centers.parquet")
    frame(spark, "invoices", [{"invoice_id": 1, "vendor_id": 1, "cost_center_id": 1, "category": "Cloud Services"}]).write.parquet(f"{scratch}/invoices.parquet")
    towers = [jobs.classified_spend(spark, scratch, taxonomy=x).first().it_tower for x in ("current", "reference")]
    assert towers[0] == "Other/Unclassified" != towers[1]


def test_open_invoices_are_paid_from_the_reporting_date_on(spark):
    def invoice(k, due, paid):
        return {"invoice_id": k, "vendor_id": 1, "amount_gross": Dec("1"), "invoice_date": D(2024, 1, 1), "due_date": due, "paid_date": paid, "status": "Paid" if paid else "Pending"}

    late = [0] * 6 + [20] * 3 + [40]
    paid = [invoice(k, D(2024, 2, 1), D(2024, 2, 1) + dt.timedelta(days=n)) for k, n in enumerate(late)]
    after = invoice(20, D(2024, 2, 1), D(2026, 2, 1))  # paid after the reporting date, so not known yet
    open_ones = [invoice(30, D(2024, 6, 20), None), invoice(31, D(2024, 1, 1), None), invoice(32, D(2024, 12, 1), None), invoice(33, None, None)]
    t = tables(spark, invoices=[*paid, after, *open_ones])
    found = {r.invoice_id: r for r in analytics.payment_delay_prediction(t, as_of=D(2024, 6, 30)).collect()}
    assert abs(found[30].predicted_delay_days - 25) < 1e-6  # ten days late already: the mean of 20, 20, 20 and 40
    assert found[31].predicted_paid_date == D(2024, 6, 30)  # later than any payment before
    assert abs(found[32].predicted_delay_days - 10) < 1e-6  # not due yet: the mean of all
    assert found[33].predicted_paid_date is None


def test_overdue_predictions_beat_the_plain_mean_on_held_out_payments(spark, sf001):
    """Invoices paid after a past date, seen from that date, with payments up to it to learn from."""
    as_of = D(2024, 6, 30)
    t = open_tables(spark, sf001)
    paid = analytics.paid_history(t).filter((F.col("invoice_date") <= F.lit(as_of)) & (F.col("paid_date") > F.lit(as_of)) & (F.col("due_date") < F.lit(as_of)))
    truth = {r.invoice_id: r.delay for r in paid.collect()}
    hidden = F.col("paid_date") > F.lit(as_of)
    seen = t.invoices.withColumns({"status": F.when(hidden, F.lit("Pending")).otherwise(F.col("status")), "paid_date": F.when(~hidden, F.col("paid_date"))})
    found = analytics.payment_delay_prediction(type(t).from_frames(spark, invoices=seen), as_of=as_of).collect()
    assert all(r.predicted_paid_date >= as_of for r in found if r.due_date)
    pairs = [(r.predicted_delay_days, truth[r.invoice_id]) for r in found if r.invoice_id in truth]
    plain = analytics.paid_history(t).filter(F.col("paid_date") <= F.lit(as_of)).agg(F.avg("delay")).first()[0]
    assert len(pairs) > 20
    assert sum(abs(p - x) for p, x in pairs) < sum(abs(plain - x) for _, x in pairs)
