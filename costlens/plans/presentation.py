"""The order in which each report is read.

Reports are returned unordered: they feed further joins, aggregations and
writes, and a global sort of a per-invoice report is a range shuffle of the
whole result that nothing downstream needs. When a report is shown to a
person (the command line, an extract for a dashboard table), ``ordered``
applies the order it is read in: the largest saving or spend first, the
earliest deadline first, and so on. Ascending keys put NULLs first and
descending keys put them last. Every order ends with the report's key, so
equal values always come out the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Report name -> (column, descending) sort keys, most significant first.
ORDER: dict[str, list[tuple[str, bool]]] = {
    "license_avg_utilization": [("utilization_pct", False), ("license_id", False)],
    "warranty_status": [("warranty_expiry", False), ("asset_id", False)],
    "spend_by_year": [("invoice_year", False)],
    "spend_by_tower": [("total_spend", True), ("it_tower", False), ("cost_type", False),
                       ("financial_type", False)],
    "shadow_it_vendors": [("total_spend", True), ("vendor_id", False)],
    "warranty_refresh_plan": [("warranty_expiry", False), ("asset_id", False)],
    "zombie_assets": [("current_book_value", True), ("asset_id", False)],
    "shelfware": [("monthly_waste", True), ("unused_seats", True), ("license_id", False)],
    "overlapping_licenses": [("combined_cost", True), ("license_id_a", False),
                             ("license_id_b", False)],
    "underutilized_licenses": [("utilization_pct", False), ("license_id", False)],
    "renewal_radar": [("potential_saving", True), ("license_id", False)],
    "untagged_costs": [("amount_gross", True), ("invoice_id", False)],
    "notice_radar": [("days_left", False), ("contract_id", False)],
    "contract_expiry_alerts": [("days_until_deadline", False), ("contract_id", False)],
    "vendor_concentration": [("total_spend", True), ("vendor_id", False)],
    "payment_efficiency": [("days_overdue", True), ("days_to_pay", False), ("invoice_id", False)],
    "budget_vs_actual": [("pct_used", True), ("cost_center_id", False)],
    "vendor_scorecard": [("credit_score", True), ("vendor_id", False)],
    "savings_tracker": [("source", True)],
    "capex_dashboard": [("refresh_cost", True), ("department_name", False)],
    "contract_renewal_calendar": [("month_start", False)],
    "vendor_spend_trend": [("vendor_id", False), ("invoice_year", False)],
    "license_renewal_calendar": [("month_start", False)],
    "contract_suggestions": [("invoice_id", False)],
    "products_held_together": [("support", True), ("confidence", True), ("other_products", False), ("product", False)],
    "misspelt_suppliers": [("group_id", False), ("vendor_id", False)],
    "cloud_cost_shifts": [("month", True), ("cost_center_id", False)],
    "cloud_commitment_sizing": [("commitment_pln", True), ("vendor_id", False)],
    "device_retirement_curve": [("model", False), ("age_years", False)],
    "next_year_commitments": [("budget_left", False), ("cost_center_id", False)],
    "license_compliance": [("missing_annual_cost", True), ("vendor_id", False), ("product_name", False)],
    "contract_billing_check": [("excess_pln", True), ("contract_id", False), ("contract_year", False)],
    "invoice_version_log": [("change_date", False), ("invoice_id", False), ("copies_change", False)],
    "stopped_deliveries": [("alert_at", True), ("vendor_id", False)],
    "license_cost_per_seat": [("cost_per_active_seat", True), ("license_id", False)],
}


def ordered(name: str, df: DataFrame) -> DataFrame:
    """``df`` (the report called ``name``) sorted for reading; reports without an order pass through."""
    keys = ORDER.get(name)
    if not keys:
        return df
    return df.orderBy(*[
        F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
        for c, descending in keys
    ])
