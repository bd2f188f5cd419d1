"""The incoming invoice feed as a stream source, and reading back per-epoch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costlens import schemas
from costlens.sources import files


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read feed files landing in ``source_dir`` as a stream with the declared feed schema.

    ``file_glob`` restricts the files picked up (for a folder that holds
    other tables too); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.INVOICE_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def feed_source(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """The folder to stream from and a file filter, for a feed stored at ``location``.

    Spark streams folders only, so a feed that is a single file is picked out of its
    parent folder by name.
    """
    if files.is_folder(spark, location):
        return location, None
    parent, _, name = location.rpartition("/")
    return parent, name


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of ``epoch=<id>`` outputs; empty (with ``schema``) if nothing was written."""
    if files.exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))
