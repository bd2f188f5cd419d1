"""Typed access to the stored tables.

A *table root* is a directory holding one Parquet dataset per table,
named ``<table>.parquet`` (a single file or a folder of part files).
Every read applies the declared schema from :mod:`costlens.schemas`; a
dataset whose columns or types differ fails instead of being read with
other types, because Spark would otherwise fill missing columns with
NULLs or silently widen types.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import schemas
from costlens.functions.joins import maybe_broadcast
from costlens.sources import files


class SchemaMismatchError(ValueError):
    """A stored dataset does not have the declared columns and types."""


def table_location(root: str, name: str) -> str:
    """Path of table ``name`` under the table root ``root``."""
    return os.path.join(root, f"{name}.parquet")


def _signature(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def verify_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise :class:`SchemaMismatchError` unless names and types agree exactly."""
    have, want = _signature(found), _signature(declared)
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        detail = "; ".join(
            part for part in (
                f"missing {missing}" if missing else "",
                f"unexpected {extra}" if extra else "",
                ", ".join(f"{c} is {have[c]} not {want[c]}" for c in wrong),
            ) if part
        )
        raise SchemaMismatchError(f"{where}: {detail}")


# Facts about a stored dataset that hold while it is unchanged: that all its
# files have the declared schema, and its row count.
_FILE_FACTS: dict[tuple, dict[str, object]] = {}
_FILE_FACTS_LIMIT = 4096


def _facts(spark: SparkSession, location: str) -> dict[str, object]:
    key = (location, files.fingerprint(spark, location))
    if key not in _FILE_FACTS and len(_FILE_FACTS) >= _FILE_FACTS_LIMIT:
        _FILE_FACTS.clear()
    return _FILE_FACTS.setdefault(key, {})


def _column_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names in the footer of each listed Parquet file; the path alone where Arrow can't open the store."""
    for batch in batches:
        names, unread = [], []
        for path in batch.column(0).to_pylist():
            try:
                system, inner = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            except (pa.ArrowInvalid, OSError):  # a store that only Spark can read
                names.append(None)
                unread.append(path)
                continue
            with system.open_input_file(unquote(inner)) as file:
                names.append(sorted(pq.read_schema(file).names))
                unread.append(None)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.list_(pa.string())), pa.array(unread, pa.string())], ["names", "path"])


def verify_files(spark: SparkSession, location: str, declared: T.StructType) -> None:
    """Check every file of a dataset against ``declared``, in tasks.

    Spark merges the footers, which finds other types and columns too many. A
    column that only some files lack needs a look at each file's own names. Where
    only Spark can open the files, it reads the footers one file at a time, several at once.
    """
    folder = files.is_folder(spark, location)
    merged = spark.read.option("mergeSchema", folder).parquet(location).schema
    verify_schema(merged, declared, location)
    if folder:
        parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(location).select("path")
        seen = parts.mapInArrow(_column_names, "names array<string>, path string").distinct().collect()
        for row in seen:
            if row["names"] is not None:
                found = T.StructType([f for f in merged.fields if f.name in row["names"]])
                verify_schema(found, declared, f"a file of {location}")
        with ThreadPoolExecutor(max_workers=16) as pool:
            unread = [row["path"] for row in seen if row["path"]]
            for path, found in zip(unread, pool.map(lambda path: spark.read.parquet(path).schema, unread)):
                verify_schema(found, declared, path)


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one stored table with its declared schema.

    With ``verify`` the schema of every file is compared with the declaration
    first (a metadata read, no data is scanned), once while the files are unchanged.
    """
    declared = schemas.ALL_TABLES[name]
    location = table_location(root, name)
    df = spark.read.schema(declared).parquet(location)
    if verify:
        facts = _facts(spark, location)
        if not facts.get("verified"):
            verify_files(spark, location, declared)
            facts["verified"] = True
    return df


def stored_row_count(df: DataFrame, location: str) -> int:
    """Row count of the stored dataset read as ``df``, counted once while its files are unchanged."""
    facts = _facts(df.sparkSession, location)
    if "rows" not in facts:
        facts["rows"] = df.count()
    return int(facts["rows"])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


DEDUPLICATED_CONF = "costlens.tables.deduplicated"


def deduplicated_default(spark: SparkSession) -> bool:
    """Whether table roots are declared free of repeated rows (``costlens.tables.deduplicated``)."""
    return str(spark.conf.get(DEDUPLICATED_CONF, "false")).strip().lower() == "true"


class Tables:
    """The bundle of stored tables that the reports read.

    Tables are opened lazily and once. ``row_count`` is memoised: it is
    the proven upper bound used to decide whether a dimension derived
    from a table may be broadcast (filters and projections only shrink
    it).

    ``deduplicated`` declares that the invoices and usage snapshots hold
    one row per key already, as the clean tables written by the warehouse
    build do. Reports then read them as they are instead of removing
    repeated rows with a shuffle of their own; on raw tables it must stay
    off, or repeats would be counted twice.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, verify: bool = True,
                 deduplicated: bool = False):
        self.spark = spark
        self.root = root
        self.verify = verify
        self.deduplicated = deduplicated
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        self._counts: dict[str, int] = {}
        self._invoices_once: DataFrame | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """A bundle over in-memory DataFrames; absent tables are empty."""
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = empty_table(self.spark, name)
            else:
                self._frames[name] = read_table(self.spark, self.root, name, self.verify)
        return self._frames[name]

    def row_count(self, name: str) -> int:
        if name not in self._counts:
            df = self.table(name)
            if self.root is not None and name not in self._given:
                self._counts[name] = stored_row_count(df, table_location(self.root, name))
            else:
                self._counts[name] = df.count()
        return self._counts[name]

    def small(self, df: DataFrame, name: str) -> DataFrame:
        """Mark ``df`` (derived from table ``name``) for broadcast when proven small."""
        return maybe_broadcast(df, self.row_count(name))

    cost_centers = property(lambda self: self.table("cost_centers"))
    vendor_accounts = property(lambda self: self.table("vendor_accounts"))
    contracts = property(lambda self: self.table("contracts"))
    employees = property(lambda self: self.table("employees"))
    software_licenses = property(lambda self: self.table("software_licenses"))
    hardware_assets = property(lambda self: self.table("hardware_assets"))
    license_usage_log = property(lambda self: self.table("license_usage_log"))
    invoices = property(lambda self: self.table("invoices"))
    invoice_feed = property(lambda self: self.table("invoice_feed"))
    license_assignments = property(lambda self: self.table("license_assignments"))
    exchange_rates = property(lambda self: self.table("exchange_rates"))

    # Stored copies of one invoice (or usage snapshot) are identical, so the
    # distinct projected rows are exactly one row per key. A distinct over
    # the projection is a hash aggregate on the kept columns only, and
    # filters on those columns can still move below it to the scan.
    def invoices_once(self, *columns: str, where=None,
                      narrow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Invoices with identical repeated rows counted once, narrowed to ``columns``.

        ``where`` and ``narrow`` (for filters that need a lookup, say) are applied first, so that
        only the rows they keep are shuffled to remove repeats.
        """
        cols = ["invoice_id"] + [c for c in columns if c != "invoice_id"]
        df = self.invoices if self._invoices_once is None else self._invoices_once
        if where is not None:
            df = df.filter(where)
        df = (df if narrow is None else narrow(df)).select(*cols)
        return df if self.deduplicated or self._invoices_once is not None else df.distinct()

    def with_invoices_once(self, location: str) -> "Tables":
        """Write the invoices once, repeated copies removed; return a bundle whose reports read that copy.

        For jobs that run many reports over the same invoices: one
        deduplicating shuffle and one write replace a shuffle per report,
        and the written table still prunes columns and pushes filters down.
        Invoices declared deduplicated are already in that shape, so
        nothing is written for them.
        """
        if self.deduplicated:
            return self
        # Date order within each file lets reporting-year filters skip row groups.
        self.invoices.distinct().sortWithinPartitions("invoice_date").write.parquet(location)
        shared = Tables(self.spark, self.root, self._frames, self.verify)
        shared._given, shared._counts = self._given, self._counts
        shared._invoices_once = self.spark.read.schema(schemas.INVOICES).parquet(location)
        return shared

    def usage_once(self, *columns: str) -> DataFrame:
        """Usage snapshots with identical repeated rows counted once."""
        cols = ["log_id"] + [c for c in columns if c != "log_id"]
        df = self.license_usage_log.select(*cols)
        return df if self.deduplicated else df.distinct()

    # Dimension views, each narrowed to what the reports use and broadcast
    # only when the source table is proven small.
    def vendors(self, *columns: str) -> DataFrame:
        return self.small(self.vendor_accounts.select("vendor_id", *columns), "vendor_accounts")

    def centers(self, *columns: str, active_only: bool = False) -> DataFrame:
        df = self.cost_centers
        if active_only:
            df = df.filter(F.col("is_active") == 1)
        return self.small(df.select("cost_center_id", *columns), "cost_centers")


def open_tables(spark: SparkSession, root: str, verify: bool = True,
                deduplicated: bool | None = None) -> Tables:
    """Open the table root ``root`` as a :class:`Tables` bundle.

    ``deduplicated`` defaults to the session setting
    ``costlens.tables.deduplicated`` (false unless set).
    """
    if deduplicated is None:
        deduplicated = deduplicated_default(spark)
    return Tables(spark, root, verify=verify, deduplicated=deduplicated)
