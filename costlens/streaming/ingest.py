"""The cost-center gate applied continuously to the invoice feed.

Each micro-batch is validated against the cost centers as they are when
the batch runs. Its verdicts are written to ``verdicts/epoch=<id>`` and
split from there into ``accepted/`` (invoice columns) and
``quarantine/`` (with the reason). Every output of a batch is written
with overwrite under its epoch id, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the
checkpoint this gives each feed row exactly one verdict across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from costlens import schemas
from costlens.plans.governance import INVOICE_COLUMNS, validate_invoices
from costlens.streaming.feed import feed_stream, read_epochs


def start_invoice_gate(spark: SparkSession, source_dir: str,
                       load_cost_centers: Callable[[], DataFrame], target: str,
                       checkpoint: str, file_glob: str | None = None,
                       available_now: bool = True, centers_rows: int | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the gate over feed files in ``source_dir``; outputs go under ``target``."""

    def gate(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        verdict_path = f"{target}/verdicts/epoch={epoch_id}"
        validate_invoices(batch, load_cost_centers(), centers_rows).write.mode(
            "overwrite").parquet(verdict_path)
        verdicts = session.read.parquet(verdict_path)
        verdicts.filter(F.col("reject_reason").isNull()).select(*INVOICE_COLUMNS).write.mode(
            "overwrite").parquet(f"{target}/accepted/epoch={epoch_id}")
        verdicts.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{target}/quarantine/epoch={epoch_id}")

    writer = (
        feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(gate)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def gate_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """All verdicts written by the gate: one row per delivered feed row."""
    schema = T.StructType(list(schemas.INVOICE_FEED.fields) + [
        T.StructField("reject_reason", T.StringType(), True),
        T.StructField("department_name", T.StringType(), True),
    ])
    return read_epochs(spark, f"{target}/verdicts", schema).select(
        "invoice_id", "batch_id", "received_at", "reject_reason"
    )


def ingest_invoice_stream(spark: SparkSession, source_dir: str,
                          load_cost_centers: Callable[[], DataFrame], target: str,
                          checkpoint: str, file_glob: str | None = None,
                          centers_rows: int | None = None) -> DataFrame:
    """Run the gate over everything available now, then return all verdicts."""
    query = start_invoice_gate(spark, source_dir, load_cost_centers, target, checkpoint,
                               file_glob, True, centers_rows)
    query.awaitTermination()
    return gate_verdicts(spark, target)
