"""Integrity checks over the stored tables, reported as violation rows.

Parquet does not enforce keys, required columns, enumerations, text
limits or references, so these jobs report what the declared rules in
:mod:`costlens.schemas` would have rejected. Each table is scanned once
per check: the rules of one table are evaluated side by side and
exploded into violation rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions.joins import maybe_broadcast
from costlens.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique_keys(t: Tables, per_task: int = 1_000_000) -> DataFrame:
    """Values of key and unique columns held by two or more stored rows (NULL never counts).

    Nearly every value is distinct, so counting them takes memory for each. The values of a column are
    therefore dealt out so that a task counts about ``per_task`` of them, however large the table is and
    however well its values compress. They are counted in their own type and turned into text afterwards.
    """
    frames = []
    for table in schemas.STORED_TABLES:
        tasks = max(1, math.ceil(t.row_count(table) / per_task))
        for col in [schemas.key_column(table)] + schemas.UNIQUE_COLUMNS.get(table, []):
            frames.append(
                t.table(table).select(F.col(col).alias("value"))
                .filter(F.col("value").isNotNull())
                .repartition(tasks, "value")
                .groupBy("value")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col("value").cast("string").alias("value"), "row_count")
            )
    return _union(frames)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null reference names no existing parent row.

    All twelve references are checked by one anti-join: child references
    are tagged with their parent table and matched against the union of
    parent keys, tagged the same way. The parents' stored row counts bound
    that union; within the broadcast limit it is broadcast, so the child
    references (three per invoice) are filtered where they lie and only
    the dangling ones are shuffled, however many rows one vendor holds.
    """
    refs, parents = [], {}
    for child, col, parent, pk in schemas.FOREIGN_KEYS:
        refs.append(
            t.table(child)
            .filter(F.col(col).isNotNull())
            .select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(schemas.key_column(child)).alias("row_key"),
                F.col(col).alias("missing_id"), F.lit(parent).alias("parent_table"),
            )
        )
        parents[parent] = pk
    keys = maybe_broadcast(_union([
        t.table(p).select(F.lit(p).alias("parent_table"), F.col(pk).alias("missing_id"))
        .filter(F.col("missing_id").isNotNull())
        for p, pk in parents.items()
    ]).distinct(), sum(t.row_count(p) for p in parents))
    return (
        _union(refs)
        .join(keys, ["parent_table", "missing_id"], "left_anti")
        .select("table_name", "column_name", "row_key", "missing_id")
        .distinct()
    )


def _required(table: str) -> list[str]:
    return [schemas.key_column(table)] + schemas.REQUIRED_COLUMNS.get(table, [])


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    """(column, failing condition) for the required columns of ``table``."""
    return [(c, F.col(c).isNull()) for c in _required(table)]


def domain_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, failing condition) for enumerations and text limits of ``table``."""
    rules = []
    for (tbl, col), members in schemas.ENUMS.items():
        if tbl == table:
            rules.append((col, "enum", F.col(col).isNotNull() & ~F.col(col).isin(*members)))
    for col, limit in schemas.TEXT_LIMITS.get(table, {}).items():
        rules.append((col, "length", F.length(F.col(col)) > limit))
    return rules


def check_not_null(t: Tables) -> DataFrame:
    """Rows missing a required value; ``row_key`` is the key as text (NULL if the key is missing)."""
    frames = []
    for table in schemas.STORED_TABLES:
        key = schemas.key_column(table)
        failed = F.explode(F.array_compact(F.array(*[
            F.when(cond, F.lit(col)) for col, cond in not_null_rules(table)
        ]))).alias("column_name")
        frames.append(
            t.table(table).select(F.col(key).cast("string").alias("row_key"), failed)
            .select(F.lit(table).alias("table_name"), "column_name", "row_key")
        )
    return _union(frames).distinct()


def check_domains(t: Tables) -> DataFrame:
    """Values outside the enumerations ('enum') or over the declared text limits ('length')."""
    frames = []
    for table in schemas.STORED_TABLES:
        rules = domain_rules(table)
        if not rules:
            continue
        key = schemas.key_column(table)
        failed = F.explode(F.array_compact(F.array(*[
            F.when(F.coalesce(cond, F.lit(False)),
                   F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in rules
        ]))).alias("f")
        frames.append(
            t.table(table).select(F.col(key).alias("row_key"), failed)
            .select(F.lit(table).alias("table_name"), "f.column_name", "f.rule", "row_key")
        )
    return _union(frames).distinct()


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """Give columns that ``batch`` omits their declared defaults for ``table``.

    Only absent columns are filled: a column that is present keeps its
    values, explicit NULLs included.
    """
    declared = {f.name: f.dataType for f in schemas.ALL_TABLES[table].fields}
    out = batch
    for col, value in schemas.DEFAULTS.get(table, {}).items():
        if col not in batch.columns:
            out = out.withColumn(col, F.lit(value).cast(declared[col]))
    return out
