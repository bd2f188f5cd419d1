"""Spend in PLN and the jobs that write tables from it, on small rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from costlens import jobs
from costlens.operators.currency import fx_normalized_spend
from costlens.plans import dashboard, spend_tables
from costlens.sources.tables import table_location
from tests.rows import D, frame, tables

RATES = [
    {"rate_id": 1, "currency": "EUR", "rate_date": D(2025, 1, 3), "rate_to_pln": Decimal("4.0000")},
    {"rate_id": 3, "currency": "EUR", "rate_date": D(2025, 1, 6), "rate_to_pln": Decimal("4.5000")},
    {"rate_id": 2, "currency": "EUR", "rate_date": D(2025, 1, 6), "rate_to_pln": Decimal("9.0000")},
]


def _invoice(i, day, currency, amount="10.00", **more):
    return {"invoice_id": i, "invoice_date": day, "currency": currency, "amount_gross": amount and Decimal(amount), **more}


def test_rates_hold_until_the_next_one_and_nothing_is_taken_over_unconverted(spark):
    t = tables(spark, exchange_rates=RATES, invoices=[
        _invoice(1, D(2025, 1, 5), " eur "), _invoice(2, D(2025, 1, 6), "EUR"), _invoice(3, D(2030, 1, 1), "EUR"),
        _invoice(4, D(2025, 1, 2), "EUR"), _invoice(5, None, "EUR"), _invoice(6, None, "pln"),
        _invoice(7, D(2025, 1, 6), "XXX"), _invoice(8, D(2025, 1, 6), None), _invoice(9, D(2025, 1, 6), "EUR", None)])
    found = {r["invoice_id"]: r["gross_pln"] for r in fx_normalized_spend(t).collect()}
    assert found == {1: 40, 2: 45, 3: 45, 4: None, 5: None, 6: 10, 7: None, 8: None, 9: None}


def test_without_rates_only_home_currency_has_a_value(spark):
    t = tables(spark, invoices=[_invoice(1, D(2025, 1, 5), "PLN"), _invoice(2, D(2025, 1, 5), "EUR")])
    assert {r["invoice_id"]: r["gross_pln"] for r in fx_normalized_spend(t).collect()} == {1: 10, 2: None}


def test_loading_the_taxonomy_again_adds_no_rows(spark, scratch):
    t = tables(spark)
    for _ in range(2):
        assert spend_tables.load_taxonomy(t, f"{scratch}/lookup").count() == 6


def test_nightly_refresh_repeated_on_its_own_output_changes_nothing(spark, sf0001, scratch):
    first = jobs.nightly_spend_refresh(spark, sf0001, f"{scratch}/first")
    t = jobs.open_tables(spark, sf0001)
    t._frames["invoices"] = spark.read.parquet(table_location(f"{scratch}/first", "invoices"))
    second = spend_tables.nightly_spend_refresh(t, f"{scratch}/second")
    assert first.count() > 0
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_contradictory_deliveries_are_quarantined_and_an_older_one_wins(spark, scratch):
    row = {"invoice_id": 1, "cost_center_id": 1, "currency": "PLN", "invoice_date": D(2025, 1, 5)}
    t = tables(spark, cost_centers=[{"cost_center_id": 1, "is_active": 1}], invoice_feed=[
        {**row, "batch_id": 1, "amount_gross": Decimal(5)},
        {**row, "batch_id": 2, "amount_gross": Decimal(6)}, {**row, "batch_id": 2, "amount_gross": Decimal(7)}])
    assert [r["spend_pln"] for r in spend_tables.nightly_spend_refresh(t, scratch + "/out").collect()] == [5]
    bad = spark.read.parquet(table_location(scratch + "/out", "invoice_quarantine")).collect()
    assert [r["reject_reason"] for r in bad] == [spend_tables.CONTRADICTORY] * 2


def test_every_fact_row_finds_one_member_in_each_dimension(spark, sf0001, scratch):
    jobs.dashboard_model(spark, sf0001, f"{scratch}/model")
    for fact, columns in dashboard.FACTS.items():
        rows = spark.read.parquet(table_location(f"{scratch}/model", fact))
        for column, dimension in columns.items():
            members = spark.read.parquet(table_location(f"{scratch}/model", dimension)).select("member_key")
            assert rows.join(members, rows[f"{column}_key"] == members["member_key"]).count() == rows.count(), column


def test_a_real_id_of_minus_one_is_not_taken_for_unknown(spark, scratch):
    t = tables(spark, vendor_accounts=[{"vendor_id": -1}, {"vendor_id": 2}], invoices=[{"invoice_id": k, "vendor_id": v} for k, v in enumerate((-1, 2, 3, None))])
    found = {r["fact_column"]: (r["fact_rows"], r["unknown_rows"]) for r in dashboard.dashboard_model(t, f"{scratch}/model").collect()}
    assert found["vendor_id"] == (4, 2) and found["contract_id"] == (4, 4)


def test_accounts_without_a_name_stand_alone_and_unknown_ids_stay(spark, scratch):
    names = [(1, "Acme  Ltd"), (2, " acme ltd"), (3, None), (4, "  ")]
    t = tables(spark, vendor_accounts=[{"vendor_id": i, "vendor_name": n} for i, n in names],
               invoices=[_invoice(1, None, "PLN", vendor_id=2), _invoice(2, None, "PLN", vendor_id=99)])
    found = {r["supplier_id"]: (r["account_count"], r["invoice_count"]) for r in spend_tables.consolidate_vendors(t, scratch + "/out").collect()}
    assert found == {1: (2, 1), 3: (1, 0), 4: (1, 0)}
    moved = spark.read.parquet(table_location(scratch + "/out", "invoices"))
    assert {r["vendor_id"] for r in moved.collect()} == {1, 99}
    assert moved.columns == frame(spark, "invoices", []).columns
