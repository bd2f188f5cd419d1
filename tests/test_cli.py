"""The command line: listing jobs, and running one with its options into a Parquet folder."""

from __future__ import annotations

import os

from costlens.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"budget_vs_actual", "contract_renewal_calendar", "peak_based_savings"} <= set(listed)


def test_run_with_as_of_and_by_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "peak")
    assert main(["peak_based_savings", sf0001, "--by", "cost_center_id", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "cost_center_id"
    assert written.count() == written.select("cost_center_id").distinct().count()
    calendar = os.path.join(scratch, "calendar")
    assert main(["contract_renewal_calendar", sf0001, "--as-of", "2025-06-30", "--out", calendar]) == 0
    assert spark.read.parquet(calendar).columns == [
        "month_start", "contract_count", "auto_renewal_count", "annual_value", "missed_deadlines"]


def test_parameters_are_typed_like_their_defaults(spark, sf0001, scratch):
    out = os.path.join(scratch, "forecast")
    assert main(["cloud_forecast", sf0001, "--param", "rate=per_month", "--out", out]) == 0
    top = os.path.join(scratch, "top")
    assert main(["top_vendors", sf0001, "--param", "n=3", "--out", top]) == 0
    assert spark.read.parquet(top).count() <= 3


def test_device_view_by_a_chosen_column(spark, sf0001, scratch):
    out = os.path.join(scratch, "by_make")
    assert main(["assets_by", sf0001, "--param", "dimension=make", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["make", "asset_count", "book_value_total"]
