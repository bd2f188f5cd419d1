"""Alerts for suppliers whose deliveries stopped, raised while the feed is read as a stream.

A supplier's deliveries form a session until it delivers nothing for the length of a silence. Spark keeps the open
sessions in its state store and closes one, with an alert, as soon as the feed's clock has passed its end.
The checkpoint and the sink's commit log make each alert final: a restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.sources import files
from costlens.streaming.feed import feed_stream

ALERTS = "vendor_id long, last_received_at timestamp, alert_at timestamp"


def _alert(session: str):
    # A delivery at the very end of the silence still breaks it, so sessions last a microsecond longer.
    return (F.col(f"{session}.end") - F.expr("interval 1 microsecond")).alias("alert_at")


def start_silence_alerts(spark: SparkSession, source_dir: str, target: str, checkpoint: str, silence_days: int = 30,
                         late_by: str = "1 day", file_glob: str | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; alerts go to ``target/alerts``.

    ``late_by`` bounds how much later than newer deliveries a delivery may be read and still count; alerts wait so long.
    """
    gap = f"{silence_days * 24} hours 1 microsecond"
    sessions = (
        feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .filter("vendor_id is not null").select("vendor_id", "received_at").withWatermark("received_at", late_by)
        .groupBy(F.session_window("received_at", gap).alias("session"), "vendor_id").agg(F.max("received_at").alias("last_received_at"))
    )
    writer = (
        sessions.select("vendor_id", "last_received_at", _alert("session")).writeStream.outputMode("append")
        .format("parquet").option("path", f"{target}/alerts").option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silence_alerts(spark: SparkSession, target: str, checkpoint: str, feed: DataFrame) -> DataFrame:
    """All alerts up to the newest delivery of ``feed``, which the stream has read.

    Besides the alerts raised by the stream these are the silences that were over by then, but for which the stream was
    still waiting for late deliveries. They are read from its state.
    """
    raised = spark.createDataFrame([], ALERTS)
    if files.exists(spark, f"{target}/alerts"):
        raised = spark.read.schema(ALERTS).parquet(f"{target}/alerts")
    if not files.exists(spark, f"{checkpoint}/state"):
        return raised
    waiting = spark.read.format("statestore").load(checkpoint).select("value.*")
    waiting = waiting.select("vendor_id", F.col("max").alias("last_received_at"), _alert("session_window"))
    return raised.union(waiting.filter(F.col("alert_at") < feed.agg(F.max("received_at")).scalar()))


def stopped_deliveries(spark: SparkSession, feed: DataFrame, source_dir: str, target: str, checkpoint: str,
                       silence_days: int = 30, file_glob: str | None = None) -> DataFrame:
    """Process everything available now, then return all alerts."""
    start_silence_alerts(spark, source_dir, target, checkpoint, silence_days, file_glob=file_glob).awaitTermination()
    return silence_alerts(spark, target, checkpoint, feed)
