"""Shards that keep rows with similar metadata together, ordered along a Hilbert curve.

Each metadata dimension is quantised to 16 cells: numbers by their approximate quantiles, text
by a hash, so that equal values share a cell. Rows are sorted by their cell's place on the
curve, whose neighbours are close in every dimension, and the order is cut into runs of equal row
counts. A reader that filters on any of the dimensions can then skip most shards.

Only ids, sizes and checksums are sorted, not the texts. Each sorted partition numbers its own rows; the
partitions' counts, one row each, give the numbers over all rows. A hot value spreads over as
many partitions and shards as its rows need, since ties are ordered by checksum and id.

Defined results for odd input: nulls of a dimension share the first cell; a null text has no
bytes and the checksum of an empty one. Repeated rows get places of their own next to each other. An
empty table gives no rows.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.common import unused_name
from costlens.plans.workspace import new_run_dir

CELL_BITS = 4
_CELLS = 1 << CELL_BITS
#: Bytes that each row takes besides its text.
ROW_BYTES = 8


def curve_place(cell: tuple[int, ...], bits: int = CELL_BITS) -> int:
    """The place of a grid cell on the Hilbert curve through all cells."""
    x = list(cell)
    for level in range(bits - 1, 0, -1):  # undo the turns of each level's sub-cube
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0], x[i] = x[0] ^ swap, x[i] ^ swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ flip) >> level & 1
    return place


def quantised(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """The cell of each dimension; numbers are cut at quantiles of all rows."""
    numeric = [c for c, kind in rows.select(*dimensions).dtypes if kind != "string"]
    shares = [k / _CELLS for k in range(1, _CELLS)]
    cuts = rows.agg(*(F.percentile_approx(c, shares, 1000).alias(c) for c in numeric)).first() if numeric else {}

    def cell(c: str) -> Column:
        if c not in numeric:
            return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(c), F.lit(_CELLS)).cast("int"))
        return sum((F.coalesce(F.col(c) > cut, F.lit(False)).cast("int") for cut in cuts[c] or []), F.lit(0))

    return [cell(c) for c in dimensions]


def _placed(rows: DataFrame, dimensions: list[str], into: str) -> DataFrame:
    """``rows`` with their cell's place on the curve."""
    curve = F.lit([curve_place(c) for c in product(range(_CELLS), repeat=len(dimensions))])
    code = F.lit(0)
    for cell in quantised(rows, dimensions):
        code = code * _CELLS + cell
    return rows.withColumn(into, F.get(curve, code))


def write_along_curve(rows: DataFrame, dimensions: list[str], ties: list[str], path: str, files: int) -> None:
    """Write whole ``rows`` to the new folder ``path`` as Parquet files, each one run of the curve.

    The files hold about equal numbers of rows. Their column statistics let a filter on any dimension skip
    most of them. Choose ``files`` so that one fits a task. ``ties`` order rows of one cell, so that a cell with very many rows
    spreads over several files.
    """
    place = unused_name("place", rows.columns)
    keys = [place, *ties]
    ordered = _placed(rows, dimensions, place).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    ordered.drop(place).write.parquet(path)


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place in the shard. Rows per shard differ by one at most.

    Columns of ``rows`` with these names are replaced.
    ``rows`` should be narrow: all of it is sorted and written to the shared checkpoint folder.
    """
    keys = ["_place", *ties]
    placed = _placed(rows, dimensions, "_place")
    ordered = placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    path = f"{new_run_dir(rows.sparkSession, 'shards')}/ordered"
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)

    stored = rows.sparkSession.read.parquet(path)
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    parts = stored.groupBy("_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(Window.partitionBy())
    parts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"), total.alias("_total"))
    rank = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    ranked = stored.join(F.broadcast(parts), "_part").withColumn("_rank", rank)
    ranked = ranked.withColumn("shard", F.expr(f"int(_rank * {shards} div _total)"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("_rank") - first).select(*[c for c in rows.columns if c.lower() not in ("shard", "slot")], "shard", "slot")


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, by source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        "lang",
    )
    placed = hilbert_shards(rows, ["source", "lang", "size"], ["text_crc32", "doc_id"], shards)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)
