"""Reports that group or match accounts, contracts and products, against brute-force versions on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

from costlens import jobs
from costlens.functions.components import connected_components
from costlens.operators.contract_suggestions import contract_suggestions
from costlens.operators.misspelt_suppliers import misspelt_suppliers
from costlens.operators.product_sets import products_held_together
from tests.rows import D, tables


def test_components_of_long_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    random.Random(1).shuffle(chain)
    links = chain + [(7, k) for k in range(8, 40)] + [(50, 51), (51, 52), (52, 50), (50, 50), (60, 60)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {n: 100 for n in range(100, 161)} | {n: 7 for n in range(7, 40)} | {n: 50 for n in (50, 51, 52)}
    assert found == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_single_typing_errors_are_found_and_chained(spark):
    names = ["Nordic Cloud Ltd", "nordic  cloud ltd", "Nordic Cluod Ltd", "Nordic Clud Ltd", "Nordic Clxd Ltd", "Nordic Clxyd Ltd",
             "Zażółć Serwis", "Zażółc Serwis", "Short", "Shorts", None, "Baltic Telecom", "Baltic Telecoms Group", "abcdefgh", "abcdefg", "aaccbbdd", "accbbdda"]
    t = tables(spark, vendor_accounts=[{"vendor_id": 10 + i, "vendor_name": n} for i, n in enumerate(names)])
    found = {r["vendor_id"]: (r["group_id"], r["group_accounts"]) for r in misspelt_suppliers(t).collect()}
    assert found == {i: (10, 6) for i in range(10, 16)} | {16: (16, 2), 17: (16, 2)}


def test_product_sets_equal_a_brute_force_count(spark):
    rng = random.Random(3)
    products = {k: f"P{k}" for k in range(6)} | {6: "P0", 7: None}
    seats = [(rng.randrange(8), rng.choice([None, *range(40)]), rng.random() < 0.1) for _ in range(260)]
    licenses = [{"license_id": k, "product_name": n, "is_active": 0 if k == 5 else 1} for k, n in products.items()]
    t = tables(spark, software_licenses=licenses, license_assignments=[
        {"assignment_id": i, "license_id": k, "employee_id": e, "released_date": D(2025, 1, 1) if gone else None} for i, (k, e, gone) in enumerate(seats)])
    held: dict[int, set[str]] = {}
    for k, e, gone in seats:
        if e is not None and not gone and k != 5 and products[k]:
            held.setdefault(e, set()).add(products[k])
    want = {}
    for size in range(2, 6):
        for chosen in combinations(sorted({p for ps in held.values() for p in ps}), size):
            n = sum(set(chosen) <= ps for ps in held.values())
            for p in chosen:
                rest = [q for q in chosen if q != p]
                share = n / max(1, sum(set(rest) <= ps for ps in held.values()))
                if n / len(held) >= 0.2 and share >= 0.5:
                    want[" | ".join(rest), p] = (n, n / len(held), share)
    found = {(r[0], r[1]): tuple(r)[2:] for r in products_held_together(t, 0.2, 0.5).collect()}
    assert found == want and len(want) > 10
    assert products_held_together(tables(spark)).isEmpty()


def test_suggested_contracts_at_the_edges_of_their_terms(spark):
    contracts = [
        {"contract_id": 1, "vendor_id": 1, "cost_center_id": 5, "start_date": D(2020, 1, 1), "end_date": D(9999, 12, 31)},
        {"contract_id": 2, "vendor_id": 1, "cost_center_id": 6, "start_date": D(2024, 5, 31), "end_date": D(2024, 6, 30)},
        {"contract_id": 3, "vendor_id": 1, "cost_center_id": None, "start_date": D(2024, 5, 31), "end_date": D(2024, 6, 30)},
        {"contract_id": 4, "vendor_id": 1, "cost_center_id": 5, "start_date": D(2024, 7, 1), "end_date": D(2024, 6, 1)}]
    asked = {1: (D(2024, 5, 31), 5, 1), 2: (D(2024, 6, 30), None, 2), 3: (D(2024, 7, 1), 6, 1), 4: (D(2019, 12, 31), 5, None), 5: (None, 5, None)}
    t = tables(spark, contracts=contracts, invoices=[{"invoice_id": i, "vendor_id": 1, "invoice_date": d, "cost_center_id": c} for i, (d, c, _) in asked.items()] * 2)
    found = {r[0]: tuple(r)[1:] for r in contract_suggestions(t).collect()}
    assert found == {1: (1, 3, True), 2: (2, 3, False), 3: (1, 1, False)}


def test_sample_tables_give_product_rules(spark, sf001):
    rules = jobs.products_held_together(spark, sf001, min_support=0.01, min_confidence=0.02)
    assert rules.filter("holders < 1 or support > 1 or confidence > 1").isEmpty()
