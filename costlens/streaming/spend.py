"""Feed analytics computed from the invoice feed read as a stream.

* Running spend per cost center, counting each invoice once in its newest
  version. The state store keeps the newest version per invoice id; each
  micro-batch writes the versions that changed under its epoch id, and
  the totals reduce that log per invoice, then per cost center. State and
  offsets live in the checkpoint, and the per-epoch overwrite makes a
  replayed batch replace its own output, so nothing is lost or doubled.
* Late arrivals: a stateless filter written to a file sink, which is
  exactly-once through its commit log; repeats are removed on read.
* Daily volume: each micro-batch is reduced to counts per (UTC day,
  distinct row) and written per epoch; the day totals are folded from
  those fragments, so counts stay exact however rows are split or
  re-delivered across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from costlens import schemas
from costlens.functions.common import utc_date
from costlens.streaming.feed import feed_stream, read_epochs

VERSION = ["received_at", "batch_id", "cost_center_id", "amount_gross"]


def start_spend_by_cost_center(spark: SparkSession, source_dir: str, target: str,
                               checkpoint: str, file_glob: str | None = None,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running-spend stream; changed invoice versions go to ``target/versions``.

    A streaming aggregation keeps, per invoice id, the newest delivered
    version (latest received_at, then highest batch_id) in the state
    store. In update mode each micro-batch emits only the invoices whose
    newest version changed; they are written under the batch's epoch id
    with overwrite, so a replayed batch replaces its own output.
    """

    def write_changes(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/versions/epoch={epoch_id}")

    newest = (
        feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .groupBy("invoice_id")
        .agg(F.max(F.struct(*VERSION)).alias("v"))
    )
    writer = newest.writeStream.outputMode("update").foreachBatch(write_changes).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def spend_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current spend per cost center: each invoice in its newest emitted version.

    The version log is reduced per invoice first (map-side, so a busy
    invoice or epoch never lands in one task), then per cost center.
    """
    version = T.StructType([T.StructField(c, schemas.INVOICE_FEED[c].dataType) for c in VERSION])
    schema = T.StructType([T.StructField("invoice_id", T.LongType()), T.StructField("v", version)])
    log = read_epochs(spark, f"{target}/versions", schema)
    newest = log.groupBy("invoice_id").agg(F.max("v").alias("v"))
    return newest.groupBy(F.col("v.cost_center_id").alias("cost_center_id")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("v.amount_gross").cast("decimal(38,2)").alias("total_gross"),
    )


def stream_spend_by_cost_center(spark: SparkSession, source_dir: str, target: str,
                                checkpoint: str, file_glob: str | None = None) -> DataFrame:
    """Process everything available now, then return the running totals."""
    start_spend_by_cost_center(spark, source_dir, target, checkpoint, file_glob).awaitTermination()
    return spend_totals(spark, target)


def late_invoice_arrivals(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          max_lag_days: int = 30, file_glob: str | None = None) -> DataFrame:
    """Feed deliveries arriving more than ``max_lag_days`` after their invoice date."""
    lag = F.datediff(utc_date("received_at"), F.col("invoice_date"))
    late = (
        feed_stream(spark, source_dir, file_glob)
        .filter(F.col("invoice_date").isNotNull())
        .select("invoice_id", "batch_id", "invoice_date", "received_at", lag.alias("lag_days"))
        .filter(F.col("lag_days") > max_lag_days)
    )
    (
        late.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .option("path", f"{target}/late").trigger(availableNow=True).start().awaitTermination()
    )
    # One row per delivery key; if a key carries differing invoice dates, the earliest is kept.
    return spark.read.parquet(f"{target}/late").groupBy("invoice_id", "batch_id", "received_at").agg(
        F.min("invoice_date").alias("invoice_date"), F.max("lag_days").alias("lag_days")
    ).select("invoice_id", "batch_id", "invoice_date", "received_at", "lag_days")


def daily_feed_volume(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      file_glob: str | None = None) -> DataFrame:
    """Per UTC day of arrival: rows delivered, distinct invoices and gross of distinct rows."""
    columns = [f.name for f in schemas.INVOICE_FEED.fields]
    fragments = f"{target}/daily"

    def reduce_batch(batch: DataFrame, epoch_id: int) -> None:
        day = utc_date(F.window("received_at", "1 day").start).alias("day_start")
        batch.groupBy(day, *columns).agg(F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite").parquet(f"{fragments}/epoch={epoch_id}")

    (
        feed_stream(spark, source_dir, file_glob).writeStream.foreachBatch(reduce_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        .awaitTermination()
    )
    rows = (
        spark.read.parquet(fragments)
        .groupBy("day_start", *columns).agg(F.sum("n").alias("n"))
    )
    return rows.groupBy("day_start").agg(
        F.sum("n").alias("rows_received"),
        F.count_distinct("invoice_id").alias("distinct_invoices"),
        F.sum("amount_gross").cast("decimal(38,2)").alias("gross_received"),
    )
