"""Level shifts and commitments against searches over all possibilities, on made-up spend."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import combinations

import numpy as np

from costlens import jobs
from costlens.operators import cloud_planning
from tests.rows import D, tables


def _all_cuts(spend: np.ndarray) -> list[int]:
    """The best cuts of a short series, by trying every choice."""
    n = len(spend)
    price = 3 * np.mean(np.diff(spend) ** 2) / 2 * np.log(n)
    choices = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            parts = np.split(spend, cuts)
            if min(map(len, parts)) >= 3:
                choices.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, 6), k, cuts))
    return list(min(choices)[2])


def test_cuts_equal_a_search_over_all_of_them():
    rng = np.random.default_rng(2)
    for k in range(120):
        spend = np.repeat(rng.integers(0, 9, 4) * 10.0, rng.integers(1, 6, 4)) if k % 2 else rng.integers(0, 3, 3 + k % 12) * 1.0
        spend = spend + rng.integers(0, 3, len(spend)) if k % 3 else spend
        if len(spend) >= 6:
            assert [s[0] for s in cloud_planning.level_shifts(spend)] == (_all_cuts(spend) if np.ptp(spend) else []), spend


def _bill(i, center, month, amount, **more):
    return {"invoice_id": i, "cost_center_id": center, "invoice_date": month, "amount_gross": Decimal(amount), "currency": "PLN",
            "category": "Cloud Services", **more}


def test_a_planted_step_is_found_and_a_flat_series_is_not(spark):
    months = [D(2024 + m // 12, m % 12 + 1, 7) for m in range(20)]
    rows = [_bill(m, 1, d, 100 + m % 2 if m < 9 else 500 + m % 2) for m, d in enumerate(months)]
    rows += [_bill(100 + m, 2, d, 70) for m, d in enumerate(months)] + [_bill(200, 3, months[0], 5), _bill(201, 3, months[19], 5)]
    found = {(r["cost_center_id"], r["month"]): (r["level_before"], r["level_after"]) for r in cloud_planning.cloud_cost_shifts(tables(spark, invoices=rows)).collect()}
    assert list(found) == [(1, D(2024, 10, 1))] and 100 < found[1, D(2024, 10, 1)][0] < 101 < 500 < found[1, D(2024, 10, 1)][1] < 501


def test_no_other_commitment_is_cheaper(spark):
    rng = random.Random(8)
    rows, use = [], {}
    for vendor in range(1, 12):
        for month in rng.sample(range(1, 13), rng.randrange(1, 13)):
            amount = rng.choice([-50, 10, 20, 20, 90, 400])
            use.setdefault(vendor, [0] * 12)[month - 1] = max(amount, 0)
            rows.append(_bill(len(rows), 1, D(2025, month, 28), amount, vendor_id=vendor))
    for discount in (0.0, 0.25, 0.3, 0.5, 1.0):
        price = 1 - Decimal(str(discount))
        want = {}
        for vendor, months in use.items():
            costs = [(12 * c * price + sum(max(u - c, 0) for u in months), c) for c in range(401)]
            if any(months):
                want[vendor] = (min(costs)[1], sum(months), min(costs)[0])
        found = cloud_planning.cloud_commitment_sizing(tables(spark, invoices=rows), "2025-12-05", discount).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == want, discount


def test_twelve_whole_months_count_across_a_leap_day(spark):
    rows = [_bill(1, 1, D(2023, 3, 1), 10, vendor_id=1), _bill(2, 1, D(2024, 2, 29), 10, vendor_id=1), _bill(3, 1, D(2023, 2, 28), 99, vendor_id=1),
            _bill(4, 1, D(2024, 3, 1), 99, vendor_id=1)]
    assert cloud_planning.cloud_commitment_sizing(tables(spark, invoices=rows), "2024-02-10").first()["on_demand_cost"] == 20


def test_sample_tables(spark, sf001):
    assert jobs.cloud_cost_shifts(spark, sf001).filter("month is null or level_before = level_after").isEmpty()
