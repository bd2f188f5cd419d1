"""Adding delivered batches to stored tables once, whatever happens in between.

A folder beside the tables remembers which batches were added. Rows are never told apart by their content,
so an invoice delivered unchanged in another batch is added again, and a batch repeated adds nothing.
Before a run adds anything, it notes the files that the tables consist of. If it is then interrupted, the next run
finds what it had added in the files that came since, and adds only the rest. One run at a time
may add to a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources import files


def _entries(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(location) if files.exists(spark, location) else spark.createDataFrame([], schema)


def _stored(spark: SparkSession, location: str) -> list[str]:
    """Files of the table; the schema, which listing doesn't need, only keeps Spark from looking for one."""
    return spark.read.schema("row string").parquet(location).inputFiles() if files.exists(spark, location) else []


def append_batches(parts: dict[str, tuple[DataFrame, list[str]]], log: str) -> None:
    """Append each of ``parts`` (table location -> rows with a ``batch_id``, and the columns to store).

    Batches added by an earlier run are left out. Those of this run count as added once every table has them.
    """
    spark = next(iter(parts.values()))[0].sparkSession
    started = _entries(spark, f"{log}/started", "run string, file string")
    finished = _entries(spark, f"{log}/finished", "run string, batch_id long, is_batch boolean")
    done = F.broadcast(finished.filter("is_batch").select(F.col("batch_id").alias("_done")).distinct())

    def fresh(rows: DataFrame) -> DataFrame:
        return rows.join(done, F.col("batch_id").eqNullSafe(F.col("_done")), "left_anti")

    interrupted = started.join(finished, "run", "left_anti").collect()
    run = interrupted[0]["run"] if interrupted else uuid.uuid4().hex
    before = {r["file"] for r in interrupted}
    if not interrupted:
        known = [(run, None), *((run, file) for location in parts for file in _stored(spark, location))]
        spark.createDataFrame(known, "run string, file string").coalesce(1).write.mode("append").parquet(f"{log}/started")
    for location, (rows, columns) in parts.items():
        since = [f for f in _stored(spark, location) if f not in before] if interrupted else []
        wanted = fresh(rows).select(*columns)
        if since:
            wanted = wanted.exceptAll(spark.read.schema(wanted.schema).parquet(*since))
        wanted.write.mode("append").parquet(location)
    batches = reduce(DataFrame.union, [rows.select("batch_id") for rows, _ in parts.values()]).distinct()
    new = spark.createDataFrame([(run, None, False)], finished.schema).union(fresh(batches).select(F.lit(run), "batch_id", F.lit(True)))
    new.coalesce(1).write.mode("append").parquet(f"{log}/finished")
