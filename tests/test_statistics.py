"""Statistical queries: approximations within their stated error, exact medians, held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators import analytics
from costlens.sources.tables import open_tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return open_tables(spark, sf001)


def test_approx_vendors_within_five_percent(t):
    approx = {r["month_start"]: r["approx_vendors"] for r in analytics.approx_distinct_vendors_by_month(t).collect()}
    exact = {
        r["m"]: r["n"] for r in t.invoices.filter(F.col("invoice_date").isNotNull() & F.col("vendor_id").isNotNull())
        .groupBy(F.trunc("invoice_date", "month").alias("m")).agg(F.countDistinct("vendor_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_group_values_within_rank_tolerance(t):
    inv = t.invoices.filter(F.col("amount_gross").isNotNull()).dropDuplicates(["invoice_id"])
    values = inv.select("category", "amount_gross").toPandas()
    result = analytics.spend_quantiles_by_category(t).toPandas()
    for _, row in result.iterrows():
        group = values[values["category"].isna()] if row["category"] is None else \
            values[values["category"] == row["category"]]
        sorted_vals = sorted(group["amount_gross"])
        n = len(sorted_vals)
        assert row["invoice_count"] == n
        for col, q in (("p50", 50), ("p90", 90), ("p99", 99)):
            target, slack = math.ceil(q / 100 * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row["category"], col)


def test_exact_median_with_a_hot_key_and_ties(spark):
    rng = np.random.default_rng(7)
    # A hot key with most rows and many ties, plus small keys with odd and even counts.
    hot = pd.DataFrame({"k": 1, "x": rng.integers(0, 50, 20001).astype(float)})
    small = pd.DataFrame({"k": [2, 2, 2, 2, 3, 3, 3], "x": [4.0, 1.0, 3.0, 2.0, 5.0, 5.0, 9.0]})
    data = pd.concat([hot, small], ignore_index=True)
    got = {r["k"]: r["median"] for r in analytics.exact_median(
        spark.createDataFrame(data).repartition(8), "k", "x", accuracy=200).collect()}
    want = data.groupby("k")["x"].median().to_dict()
    assert got == pytest.approx(want)


def test_median_brackets_narrow_with_each_level(spark):
    rng = np.random.default_rng(11)
    # A hot key of 200,000 mostly distinct values and a small key.
    hot = pd.DataFrame({"k": 1, "x": rng.normal(100.0, 30.0, 200000).round(3)})
    small = pd.DataFrame({"k": [2, 2, 2], "x": [7.0, 1.0, 4.0]})
    data = spark.createDataFrame(pd.concat([hot, small], ignore_index=True)).repartition(8)
    widths = {}
    for levels in (1, 2):
        plan, _, keys = analytics.median_brackets(data, "k", "x", accuracy=1000, levels=levels)
        assert keys == 2
        rows = {r["k"]: r for r in plan.collect()}
        widths[levels] = rows[1]["inside"]
        assert rows[1]["below"] < rows[1]["k1"] and rows[1]["below"] + rows[1]["inside"] >= rows[1]["k2"]
    assert widths[1] < 200000 / 100 and widths[2] < widths[1] / 20
    got = {r["k"]: r["median"] for r in analytics.exact_median(data, "k", "x", accuracy=1000).collect()}
    assert got == pytest.approx({1: hot["x"].median(), 2: 4.0})


def test_outliers_against_brute_force(t):
    inv = t.invoices.dropDuplicates(["invoice_id"]).filter(
        F.col("vendor_id").isNotNull() & F.col("amount_gross").isNotNull()
    ).select("invoice_id", "vendor_id", "amount_gross").toPandas()
    inv["amount"] = inv["amount_gross"].astype(float)
    stats = inv.groupby("vendor_id")["amount"].agg(["median", "count"])
    keep = stats[(stats["count"] >= 5) & (stats["median"] > 0)]
    merged = inv.merge(keep, left_on="vendor_id", right_index=True)
    want = set(merged[merged["amount"] > 10 * merged["median"]]["invoice_id"])
    got = {r["invoice_id"] for r in analytics.invoice_amount_outliers(t).collect()}
    assert got == want and got


def _held_out_errors(history):
    held_out = F.pmod(F.xxhash64("invoice_id"), F.lit(5)) == 0
    train, test = history.filter(~held_out), history.filter(held_out)
    model = analytics.DelayProfile.fit(train)
    mean = train.agg(F.avg("delay")).first()[0]
    return model.predict(test).agg(
        F.avg((F.col("prediction") - F.col("delay")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("delay")) ** 2).alias("base"),
    ).first()


def test_delay_profile_recovers_known_effects(spark):
    # Made-up paid invoices: vendor 1 pays 20 days late, vendor 2 six days early, and
    # 14-day terms add four days; the rest is small noise.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        vendor, terms = int(rng.integers(1, 4)), int(rng.choice([14, 30]))
        delay = {1: 20, 2: -6, 3: 0}[vendor] + (4 if terms == 14 else 0) + int(rng.integers(-2, 3))
        rows.append((i, vendor, i % 7, "Cloud Services", terms, float(delay)))
    history = spark.createDataFrame(
        rows, "invoice_id long, vendor_id long, cost_center_id long, category string, "
              "terms_days int, delay double")
    err = _held_out_errors(history)
    assert err["model"] < 0.1 * err["base"]


def test_delay_profile_does_no_harm_on_real_history(t):
    err = _held_out_errors(analytics.paid_history(t))
    assert err["model"] <= 1.01 * err["base"]


def test_delay_prediction_covers_open_invoices_only(t):
    pred = analytics.payment_delay_prediction(t)
    statuses = {r["status"] for r in pred.select("status").distinct().collect()}
    assert not {"Paid", "paid", "PAID", "Cancelled"} & statuses
    assert pred.filter(F.col("predicted_delay_days").isNull()).count() == 0


def test_outliers_are_the_same_when_vendors_exceed_the_broadcast_limit(spark, sf0001):
    want = sorted(jobs.invoice_amount_outliers(spark, sf0001).collect())
    spark.conf.set("costlens.broadcast.maxRows", "1")
    try:
        found = sorted(jobs.invoice_amount_outliers(spark, sf0001).collect())
    finally:
        spark.conf.unset("costlens.broadcast.maxRows")
    assert want and found == want
