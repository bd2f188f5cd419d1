"""Relations that must hold between reports on the sample tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlens import jobs


def totals(df, count="invoice_count", amount="total_gross"):
    row = df.agg(F.sum(count).alias("n"), F.sum(amount).alias("s")).collect()[0]
    return row["n"], row["s"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    path = os.path.join(os.path.dirname(sf001), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("report,amount", [
    ("spend_by_year", "total_gross"), ("spend_by_category", "total_gross"),
    ("spend_by_currency", "total_gross"), ("capex_opex_split", "total_spend"),
])
def test_spend_breakdowns_add_up_to_the_invoice_summary(spark, folder, report, amount):
    row = jobs.invoice_summary(spark, folder).collect()[0]
    summary = (row["invoice_count"], row["total_gross"])
    assert totals(getattr(jobs, report)(spark, folder), amount=amount) == summary


def test_tower_totals_add_up_to_the_classified_invoices(spark, folder):
    towers = totals(jobs.spend_by_tower(spark, folder), amount="total_spend")
    rows = jobs.classified_spend(spark, folder).agg(F.count(F.lit(1)), F.sum("amount_gross")).collect()[0]
    assert towers == (rows[0], rows[1])


def test_radar_covers_the_underutilized_licenses_and_the_software_saving(spark, folder):
    under = {r["license_id"] for r in jobs.underutilized_licenses(spark, folder).collect()}
    radar = jobs.renewal_radar(spark, folder).collect()
    assert {r["license_id"] for r in radar} == under
    software = [r for r in jobs.savings_tracker(spark, folder).collect() if r["source"] == "SOFTWARE"][0]
    assert software["item_count"] == len(radar)
    # The tracker rounds the sum once; the radar rounds each saving, so they may differ by
    # half a cent per license.
    savings = [r["potential_saving"] for r in radar if r["potential_saving"] is not None]
    if savings:
        assert abs(software["saving"] - sum(savings)) <= Decimal("0.005") * len(radar)
    else:
        assert software["saving"] is None


def test_every_feed_row_is_accepted_or_rejected(spark, sf001, scratch):
    outcome = jobs.ingest_invoices(spark, sf001, target=scratch).collect()
    assert all(r["rows_in"] == r["rows_accepted"] + r["rows_rejected"] for r in outcome)
    feed_rows = spark.read.parquet(os.path.join(sf001, "invoice_feed.parquet")).count()
    assert sum(r["rows_in"] for r in outcome) == feed_rows


def test_stream_gate_gives_the_batch_gate_verdicts(spark, sf001, scratch):
    cols = ["invoice_id", "batch_id", "received_at", "reject_reason"]
    batch = jobs.validate_invoices(spark, sf001).select(*cols)
    stream = jobs.ingest_invoice_stream(spark, sf001, target=scratch).select(*cols)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
