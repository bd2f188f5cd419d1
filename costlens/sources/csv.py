"""CSV exchange with the dashboard.

Exports: header line, comma separator, UTF-8, CRLF line ends, ISO dates,
decimals with their scale, NULL written as the literal ``NULL``, and
RFC 4180 quoting (fields holding a comma, quote or line break are quoted,
quotes doubled). Imports read the same dialect back with the declared
schema and fail on the first line that does not parse.

One consequence of the format: a text field whose value is exactly
``NULL`` cannot be told from a missing value and reads back as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.sources.tables import Tables

EXPORTED_TABLES = ["cost_centers", "vendor_accounts", "contracts", "software_licenses",
                   "license_usage_log"]

# Existing dashboard extracts name the usage table in the plural; imports
# fall back to that name when no export under the table's own name exists.
ALTERNATE_NAMES = {"license_usage_log": "licenses_usage_log"}

_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "encoding": "UTF-8", "lineSep": "\r\n",
    "nullValue": "NULL", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "header": "true", "sep": ",", "encoding": "UTF-8", "nullValue": "NULL", "quote": '"',
    "escape": '"', "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true", "mode": "FAILFAST",
}


def export_location(target: str, table: str) -> str:
    """Folder of the exported ``table`` under ``target``."""
    return f"{target}/{table}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder in the dashboard dialect (overwriting ``path``)."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV folder in the dashboard dialect with ``table``'s declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[table]).options(**_READ_OPTIONS).csv(path)


def export_csv(t: Tables, target: str, tables: list[str] | None = None) -> DataFrame:
    """Export tables as CSV folders under ``target``; returns data lines written per table.

    The counts are taken by reading the written folders back, so they
    reflect what a reader of the files will see.
    """
    names = tables or EXPORTED_TABLES
    for name in names:
        write_csv(t.table(name), export_location(target, name))
    counts = [
        read_csv(t.spark, export_location(target, name), name)
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def import_csv(spark: SparkSession, target: str, table: str = "software_licenses") -> DataFrame:
    """Read an exported table back from ``target`` as a typed table.

    ``target/<table>.csv`` may be a folder of part files or a single file;
    for the usage table an extract named ``licenses_usage_log.csv`` is
    read when the table's own name is absent.
    """
    try:
        return read_csv(spark, export_location(target, table), table)
    except AnalysisException:
        if table not in ALTERNATE_NAMES:
            raise
        return read_csv(spark, export_location(target, ALTERNATE_NAMES[table]), table)
