"""Predicted invoice categories, on made-up invoices whose categories follow a known rule, and on the sample tables."""

from __future__ import annotations

import random

import pytest

from costlens import jobs
from costlens.operators import category_prediction
from tests.rows import tables

CATEGORIES = ["Telecom", "Cloud Services", "Hardware", "Support", "Training"]


def _invoices(rule, count=4000):
    """Every tenth invoice lacks its category; ``rule`` gives it from vendor and description."""
    rng, rows, truth = random.Random(5), [], {}
    for i in range(count):
        vendor, text = rng.randrange(60), f"{rng.choice('abcdefghij') * 3} service {rng.randrange(8)}"
        truth[i] = rule(rng, vendor, text)
        rows.append({"invoice_id": i, "vendor_id": vendor, "description": text, "category": truth[i] if i % 10 else rng.choice([None, " \t"])})
    return rows, truth


@pytest.mark.parametrize("rule", [
    lambda rng, vendor, text: CATEGORIES[vendor * 7 % 5],
    lambda rng, vendor, text: CATEGORIES[ord(text[0]) % 5 if text[-1] < "4" else 4],
], ids=["vendor decides", "description decides"])
def test_a_clue_that_decides_the_category_is_followed(spark, scratch, rule):
    rows, truth = _invoices(rule)
    found = category_prediction.predict_invoice_category(tables(spark, invoices=rows), scratch).collect()
    assert {r["invoice_id"] for r in found} == {i for i in truth if i % 10 == 0}
    assert sum(r["predicted_category"] == truth[r["invoice_id"]] for r in found) >= 0.95 * len(found)
    measured = {r["choice"]: r["accuracy"] for r in spark.read.parquet(f"{scratch}/category_accuracy").collect()}
    assert max(measured.values()) >= 0.95 > 0.7 > measured["most common category"]


def test_unrelated_clues_cost_no_accuracy(spark, scratch):
    rows, truth = _invoices(lambda rng, vendor, text: rng.choices(CATEGORIES, [4, 2, 2, 1, 1])[0])
    found = category_prediction.predict_invoice_category(tables(spark, invoices=rows), scratch).collect()
    right = sum(r["predicted_category"] == truth[r["invoice_id"]] for r in found) / len(found)
    common = sum(c == "Telecom" for i, c in truth.items() if i % 10 == 0) / len(found)
    assert right >= common - 0.02


def test_new_and_missing_clues_still_get_a_category(spark, scratch):
    rows = [{"invoice_id": i, "vendor_id": i % 3, "description": "phone bill" if i % 2 else "new laptop",
             "category": " Telecom " if i % 2 else "Hardware"} for i in range(200)]
    asked = [(1000, None, None), (1001, 99, "a laptop, never billed before"), (1002, 99, "PHONE and phone"), (1003, None, "")]
    rows += [{"invoice_id": i, "vendor_id": v, "description": d} for i, v, d in asked]
    found = category_prediction.predict_invoice_category(tables(spark, invoices=rows), scratch).collect()
    named = {r["invoice_id"]: r["predicted_category"] for r in found}
    assert named[1001] == "Hardware" and named[1002] == "Telecom" and {named[1000], named[1003]} <= {"Hardware", "Telecom"}


def test_without_examples_there_is_no_category(spark, scratch):
    found = category_prediction.predict_invoice_category(tables(spark, invoices=[{"invoice_id": 1, "vendor_id": 1}]), scratch).collect()
    assert [tuple(r) for r in found] == [(1, None)]


def test_sample_invoices_are_predicted_no_worse_than_by_the_common_category(spark, sf001, scratch):
    jobs.predict_invoice_category(spark, sf001, scratch).collect()
    measured = {r["choice"]: r for r in spark.read.parquet(f"{scratch}/category_accuracy").collect()}
    common = measured["most common category"]
    assert common["examples"] > 1000 and max(r["accuracy"] for r in measured.values()) >= common["accuracy"] > 0.1
