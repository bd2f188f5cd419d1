"""The invoice insert rule: every invoice must name an existing, active cost center.

``validate_invoices`` gives each incoming row its verdict with one join
against the cost centers; ``ingest_invoices`` appends the accepted rows
and either quarantines the rejected ones or stops at the first batch that
has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.joins import maybe_broadcast
from costlens.plans.batch_log import append_batches
from costlens.sources.tables import table_location

UNKNOWN = "UNKNOWN_COST_CENTER"
INACTIVE = "INACTIVE_COST_CENTER"
INVOICE_COLUMNS = [f.name for f in schemas.INVOICES.fields]


class InvoiceRejectedError(RuntimeError):
    """A batch held a row that the insert rule rejects."""


def validate_invoices(batch: DataFrame, cost_centers: DataFrame,
                      centers_rows: int | None = None) -> DataFrame:
    """Add ``reject_reason`` and ``department_name`` to every row of ``batch``.

    UNKNOWN_COST_CENTER: the id is NULL, matches nothing, or its flag is
    NULL. INACTIVE_COST_CENTER: the flag is 0, naming the department.
    Anything else is accepted (reason NULL). Pass ``centers_rows`` (an upper
    bound on the cost center count) to let the lookup be broadcast.
    """
    lookup = cost_centers.select(
        F.col("cost_center_id").alias("_cc_id"),
        F.col("is_active").alias("_cc_flag"),
        F.col("department_name").alias("_cc_name"),
    )
    if centers_rows is not None:
        lookup = maybe_broadcast(lookup, centers_rows)
    joined = batch.join(lookup, batch["cost_center_id"] == lookup["_cc_id"], "left")
    reason = F.when(
        F.col("cost_center_id").isNull() | F.col("_cc_flag").isNull(), F.lit(UNKNOWN)
    ).when(F.col("_cc_flag") == 0, F.lit(INACTIVE))
    return (
        joined.withColumn("reject_reason", reason)
        .withColumn("department_name",
                    F.when(F.col("reject_reason") == INACTIVE, F.col("_cc_name")))
        .drop("_cc_id", "_cc_flag", "_cc_name")
    )


def batch_outcomes(verdicts: DataFrame) -> DataFrame:
    """Per batch_id: rows in, accepted and rejected."""
    return verdicts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reject_reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
    )


def ingest_invoices(feed: DataFrame, cost_centers: DataFrame, target: str,
                    on_error: str = "quarantine", centers_rows: int | None = None) -> DataFrame:
    """Gate feed batches by cost center and append the accepted invoices under ``target``.

    ``quarantine``: accepted rows are appended to ``invoices.parquet`` and
    rejected rows, with their reason, to ``invoice_quarantine.parquet``.
    ``fail``: batches are taken in batch_id order; the batches before the
    first one with a rejected row are appended whole, nothing of that batch
    or later ones is written, and :class:`InvoiceRejectedError` names the
    reason. Batches added by an earlier run are not added again (see :mod:`costlens.plans.batch_log`), so a job
    may be repeated. Returns the per-batch outcome.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    verdicts = validate_invoices(feed, cost_centers, centers_rows)
    accepted, rejected = verdicts.filter("reject_reason is null"), verdicts.filter("reject_reason is not null")
    invoices, log = table_location(target, "invoices"), f"{target}/invoice_batches"
    if on_error == "quarantine":
        append_batches({invoices: (accepted, INVOICE_COLUMNS),
                        table_location(target, "invoice_quarantine"): (rejected, verdicts.columns)}, log)
        return batch_outcomes(verdicts)
    bad = rejected.groupBy("batch_id").agg(F.min("reject_reason").alias("reason")).orderBy("batch_id").first()
    if bad:
        accepted = accepted.filter(F.col("batch_id") < bad["batch_id"])
    append_batches({invoices: (accepted, INVOICE_COLUMNS)}, log)
    if bad:
        raise InvoiceRejectedError(f"batch {bad['batch_id']} rejected: {bad['reason']}; earlier batches were written")
    return batch_outcomes(verdicts)
