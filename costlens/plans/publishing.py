"""Publishing results: SQL views for ad-hoc analysis and the written report pack."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.common import DEFAULT_AS_OF, as_date
from costlens.operators import cloud, hardware, licenses, procurement, profiling, reports, spend
from costlens.plans.workspace import new_run_dir
from costlens.sources.tables import Tables

VIEWS = ("v_master_it_spend", "v_final_spend_analysis", "v_contract_expiry_alerts")


def register_views(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish reviewed spend, classified spend and expiry alerts as temporary SQL views.

    Returns each view's row count, counted through SQL on the view.
    Publishing again replaces views of the same name.
    """
    as_of = as_date(as_of)
    spend.reviewed_spend(t).createOrReplaceTempView("v_master_it_spend")
    spend.classified_spend(t).createOrReplaceTempView("v_final_spend_analysis")
    procurement.contract_expiry_alerts(t, as_of).createOrReplaceTempView("v_contract_expiry_alerts")
    return reduce(DataFrame.unionByName, [
        t.spark.sql(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}") for v in VIEWS
    ])


def report_pack(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The reports of the pack, by name, with default parameters and ``as_of``."""
    as_of = as_date(as_of)
    return {
        "table_row_counts": profiling.table_row_counts(t),
        "invoice_summary": profiling.invoice_summary(t),
        "top_vendors": profiling.top_vendors(t),
        "license_avg_utilization": profiling.license_avg_utilization(t),
        "warranty_status": profiling.warranty_status(t, as_of),
        "category_crosstab": profiling.category_crosstab(t),
        "master_spend": spend.master_spend(t),
        "category_mismatches": spend.category_mismatches(t),
        "reviewed_spend": spend.reviewed_spend(t),
        "classified_spend": spend.classified_spend(t),
        "spend_by_tower": spend.spend_by_tower(t),
        "shadow_it_vendors": spend.shadow_it_vendors(t),
        "warranty_refresh_plan": hardware.warranty_refresh_plan(t, as_of),
        "zombie_assets": hardware.zombie_assets(t),
        "offboarding_gaps": hardware.offboarding_gaps(t),
        "shelfware": licenses.shelfware(t),
        "overlapping_licenses": licenses.overlapping_licenses(t),
        "underutilized_licenses": licenses.underutilized_licenses(t),
        "renewal_radar": licenses.renewal_radar(t),
        "commitment_tracking": cloud.commitment_tracking(t),
        "cloud_forecast": cloud.cloud_forecast(t, as_of),
        "untagged_costs": cloud.untagged_costs(t),
        "notice_radar": procurement.notice_radar(t, as_of),
        "vendor_concentration": procurement.vendor_concentration(t),
        "payment_efficiency": procurement.payment_efficiency(t, as_of),
        "budget_vs_actual": reports.budget_vs_actual(t, as_of),
        "vendor_scorecard": procurement.vendor_scorecard(t),
        "savings_tracker": reports.savings_tracker(t),
        "capex_dashboard": hardware.capex_dashboard(t, as_of),
        "contract_expiry_alerts": procurement.contract_expiry_alerts(t, as_of),
    }


def publish_report_pack(t: Tables, target: str, as_of: dt.date = DEFAULT_AS_OF,
                        parallelism: int = 8) -> DataFrame:
    """Run every report of the pack for ``as_of`` and write each to its own folder.

    Folders are ``target/as_of=<date>/<report>``, overwritten on a rerun for
    the same date. The invoices are deduplicated once, into the shared
    checkpoint folder, for all reports. Reports are
    independent Spark jobs, submitted ``parallelism`` at a time so small
    ones overlap. Returns each report's row count, read back from what was
    written.
    """
    as_of = as_date(as_of)
    base = f"{target}/as_of={as_of.isoformat()}"
    pack = report_pack(t.with_invoices_once(new_run_dir(t.spark, "report-pack-invoices")), as_of)

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, pack.items()))
    return reduce(DataFrame.unionByName, [
        t.spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name in pack
    ])
