"""Table maintenance: appends, keyed inserts, feed merges, date shifts and the warehouse build.

Parquet tables cannot be updated in place, so every job that changes a
table writes a new version to a location the caller names and returns
the written result read back. A new version goes to a location that must
not exist yet; only the warehouse build replaces, on a rerun, the folders
it names under its target. Jobs are deterministic: a rerun with the
same inputs writes the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.joins import maybe_broadcast
from costlens.operators.validation import apply_defaults, domain_rules, not_null_rules
from costlens.plans.workspace import new_run_dir
from costlens.sources import files
from costlens.sources.tables import Tables, read_table, table_location

INVOICE_COLUMNS = [f.name for f in schemas.INVOICES.fields]


def append_rows(spark: SparkSession, table_root: str, batch: DataFrame,
                table: str = "invoices") -> DataFrame:
    """Append ``batch`` to ``table`` under ``table_root``, filling omitted columns with defaults.

    Columns are matched by name; nothing is merged or removed. Returns the
    table as stored after the append.
    """
    declared = schemas.ALL_TABLES[table]
    rows = apply_defaults(batch, table).select(
        *[F.col(f.name).cast(f.dataType) for f in declared.fields]
    )
    rows.write.mode("append").parquet(table_location(table_root, table))
    return read_table(spark, table_root, table)


def _first_per_key(rows: DataFrame, key: str, order: list[str], columns: list[str],
                   newest: bool) -> DataFrame:
    """One row per ``key``: the greatest (or least) by ``order``, carrying ``columns``.

    A max/min over a struct led by the ordering columns aggregates
    map-side, so a key delivered very many times is reduced before the
    shuffle instead of being gathered in one task.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in columns])
    agg = F.max(packed) if newest else F.min(packed)
    return rows.groupBy(key).agg(agg.alias("_m")).select(
        *[F.col(f"_m._v_{c}").alias(c) for c in columns]
    )


def _stored_and_delivered(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored and feed invoices together; ``_src`` is 0 for stored rows, 1 for feed rows."""
    stored = existing.select(
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("long").alias("batch_id"), *INVOICE_COLUMNS,
    )
    return stored.unionByName(
        feed.select(F.lit(1).alias("_src"), "received_at", "batch_id", *INVOICE_COLUMNS))


def append_new(rows: DataFrame, location: str) -> None:
    """Append the ``rows`` that the invoice dataset at ``location`` does not hold unchanged already.

    A job that runs again after a failure, or by mistake, so adds nothing twice. Only stored
    rows with an id among the new ones are compared.
    """
    if files.exists(rows.sparkSession, location):
        stored = rows.sparkSession.read.schema(rows.schema).parquet(location)
        ids = rows.select("invoice_id").distinct()
        rows = rows.exceptAll(stored.join(ids, "invoice_id", "left_semi").select(rows.columns))
    rows.write.mode("append").parquet(location)


def insert_ignore(existing: DataFrame, batch: DataFrame, target: str) -> DataFrame:
    """Add batch invoices whose id is not stored yet; stored rows win.

    For a new id the earliest delivery (received_at, then batch_id) is
    taken. The new version is written to ``target``; running again with
    its output as ``existing`` adds nothing.
    """
    first = _first_per_key(_stored_and_delivered(existing, batch), "invoice_id",
                           ["_src", "received_at", "batch_id"], INVOICE_COLUMNS, newest=False)
    first.write.parquet(target)
    return existing.sparkSession.read.schema(schemas.INVOICES).parquet(target)


def insert_strict(existing: DataFrame, feed: DataFrame, target: str,
                  feed_rows: int | None = None) -> DataFrame:
    """Insert each feed batch only if none of its invoice ids is stored or repeated in it.

    Each batch is checked against ``existing`` alone, never against other
    batches. Rows of accepted batches are appended to ``target``; a
    rejected batch writes nothing. Returns one verdict row per batch.

    Only stored ids that the feed names matter, so the stored ids are
    first narrowed by a semi-join against the feed's keys; with
    ``feed_rows`` (a bound on the feed's size) within the broadcast limit
    the keys are broadcast and the stored table is filtered where it lies
    instead of being shuffled.
    """
    keys = feed.select("invoice_id").distinct()
    if feed_rows is not None:
        keys = maybe_broadcast(keys, feed_rows)
    stored = (
        existing.select("invoice_id").join(keys, "invoice_id", "left_semi")
        .distinct().withColumn("_stored", F.lit(True))
    )
    per_key = (
        feed.groupBy("batch_id", "invoice_id").agg(F.count(F.lit(1)).alias("n"))
        .join(stored, "invoice_id", "left")
    )
    conflict = (F.col("n") >= 2) | F.coalesce(F.col("_stored"), F.lit(False))
    verdict = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("batch_rows"),
        F.count_if(conflict).alias("conflicting_keys"),
    ).withColumn("accepted", F.col("conflicting_keys") == 0)
    verdict = verdict.select("batch_id", "batch_rows", "conflicting_keys", "accepted")
    ok = verdict.filter("accepted").select("batch_id")
    append_new(feed.join(ok, "batch_id", "left_semi").select(*INVOICE_COLUMNS), target)
    return verdict


def merge_invoice_feed(existing: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Upsert the feed into the stored invoices: the newest delivered version of each id wins.

    Stored rows rank below every feed row; feed rows rank by received_at,
    then batch_id. The result does not depend on delivery order, so a
    replay of the same feed writes the same table.
    """
    merged = _first_per_key(_stored_and_delivered(existing, feed), "invoice_id",
                            ["_src", "received_at", "batch_id"], INVOICE_COLUMNS, newest=True)
    merged.write.parquet(target)
    return existing.sparkSession.read.schema(schemas.INVOICES).parquet(target)


def shift_dates(t: Tables, target: str, years: int = 5) -> DataFrame:
    """Move business dates forward by ``years`` × 12 months, writing shifted copies to ``target``.

    A day past the month's end clamps to its last day; NULL stays NULL.
    A location that exists already is refused. Returns the shifted invoices read back.
    """
    for table, cols in schemas.SHIFTED_DATES.items():
        df = t.table(table)
        df.withColumns({c: F.add_months(F.col(c), 12 * years) for c in cols}).write.parquet(
            table_location(target, table))
    return read_table(t.spark, target, "invoices")


def _checked(t: Tables, table: str, clean_root: str) -> DataFrame:
    """Distinct rows of ``table`` with the array of rules each breaks (empty when clean).

    The rows are partitioned by their key once: identical rows share the
    key, so removing them, counting the differing rows per key and joining
    that count back all run on that one partitioning, with no further
    shuffle of the table. Keys repeat only in dirty rows, so no partition
    is much larger than another.
    """
    key = schemas.key_column(table)
    rows = t.table(table).repartition(key).distinct()
    dupes = (
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .select(F.col(key).alias("_dup_key"), F.lit(True).alias("_dup"))
    )
    checked = rows.join(dupes, rows[key] == dupes["_dup_key"], "left").drop("_dup_key")
    rules = [F.when(cond, F.lit(f"not_null:{col}")) for col, cond in not_null_rules(table)]
    rules += [F.when(F.coalesce(cond, F.lit(False)), F.lit(f"{rule}:{col}"))
              for col, rule, cond in domain_rules(table)]
    rules.append(F.when(F.col("_dup"), F.lit(f"duplicate_key:{key}")))
    for i, (child, col, parent, pk) in enumerate(schemas.FOREIGN_KEYS):
        if child != table:
            continue
        alias = f"_fk{i}"
        parents = maybe_broadcast(
            read_table(t.spark, clean_root, parent, verify=False).select(F.col(pk).alias(alias)),
            t.row_count(parent),
        )
        checked = checked.join(parents, checked[col] == parents[alias], "left")
        rules.append(F.when(F.col(col).isNotNull() & F.col(alias).isNull(),
                            F.lit(f"foreign_key:{col}")))
    out = checked.withColumn("rules", F.array_compact(F.array(*rules)))
    return out.select(*[f.name for f in schemas.STORED_TABLES[table].fields], "rules")


def dependency_levels() -> list[list[str]]:
    """Stored tables grouped so that every table comes after the tables it references."""
    parents = {name: set() for name in schemas.STORED_TABLES}
    for child, _, parent, _ in schemas.FOREIGN_KEYS:
        if parent != child:
            parents[child].add(parent)
    level: dict[str, int] = {}
    while len(level) < len(parents):
        for name, deps in parents.items():
            if name not in level and deps <= set(level):
                level[name] = 1 + max((level[d] for d in deps), default=-1)
    return [[n for n in parents if level[n] == k] for k in range(max(level.values()) + 1)]


# Clean tables written in date order within each file, so that the Parquet
# row-group statistics let date-range filters (a reporting year, say) skip
# most of every file without a further shuffle or a directory per day.
DATE_ORDERED = {"invoices": "invoice_date", "license_usage_log": "snapshot_date"}


def warehouse_build(t: Tables, target: str) -> DataFrame:
    """Turn the raw tables into clean typed tables, quarantining rule violations.

    Per table, in dependency order (parents first, independent tables
    concurrently): identical rows count
    once; a row is quarantined if it misses a required value, breaks an
    enumeration or text limit, names a parent that did not survive, or
    shares its key with a different row. Clean rows go to
    ``target/clean/<table>.parquet``, quarantined ones with their rule
    names to ``target/quarantine/<table>.parquet``. Clean invoices and
    usage snapshots are sorted by date within each file (see
    ``DATE_ORDERED``). Outputs are overwritten, so a rerun gives the same
    tables. Returns the counts.
    """
    spark = t.spark
    clean_root, bad_root = f"{target}/clean", f"{target}/quarantine"
    work = new_run_dir(spark, "warehouse-checked")

    def build(table: str) -> None:
        _checked(t, table, clean_root).write.parquet(f"{work}/{table}")
        checked = spark.read.parquet(f"{work}/{table}")
        clean = checked.filter(F.size("rules") == 0).drop("rules")
        if table in DATE_ORDERED:
            clean = clean.sortWithinPartitions(DATE_ORDERED[table])
        clean.write.mode("overwrite").parquet(table_location(clean_root, table))
        checked.filter(F.size("rules") > 0).write.mode("overwrite").parquet(
            table_location(bad_root, table))

    for level in dependency_levels():
        for name in level:
            t.row_count(name)
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(build, level))
    counts = []
    for table in schemas.STORED_TABLES:
        read = t.table(table).agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(table_location(clean_root, table)).agg(
            F.count(F.lit(1)).alias("rows_written"))
        bad = spark.read.parquet(table_location(bad_root, table)).agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        counts.append(
            read.select(F.lit(table).alias("table_name"), "rows_read",
                        written.scalar().alias("rows_written"), bad.scalar().alias("rows_quarantined"))
        )
    return reduce(DataFrame.unionByName, counts)
