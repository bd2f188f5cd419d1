"""Dashboard figures for every mix of filters, computed ahead and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.common import dec, financial_type
from costlens.operators.currency import pln_totals, with_pln
from costlens.sources.tables import Tables

FILTERS = ["invoice_year", "cost_center_id", "category", "financial_type"]
#: Size of the stored supplier sketches: 2^12 registers, an error of about 1.6 %.
SKETCH_BITS = 12


def write_spend_cube(t: Tables, location: str) -> DataFrame:
    """Write one row per mix of filters and values that occurs, and return the cube.

    The invoices are reduced once, to their finest combinations; all coarser rows are added up from those.
    Suppliers can't be added up, so ``vendors`` holds a sketch of them that can be merged.
    """
    inv = with_pln(t, t.invoices_once("invoice_date", "cost_center_id", "category", "is_capex", "vendor_id", "currency", "amount_gross"))
    cells = inv.groupBy(F.year("invoice_date").alias("invoice_year"), "cost_center_id", "category", financial_type().alias("financial_type")).agg(
        *pln_totals(), F.hll_sketch_agg("vendor_id", SKETCH_BITS).alias("vendors"))
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in FILTERS])
    cube = cells.cube(*FILTERS).agg(
        used.alias("filters"), F.sum("invoice_count").alias("invoice_count"), dec(F.sum("spend_pln")).alias("spend_pln"),
        F.sum("unconverted_count").alias("unconverted_count"), F.hll_union_agg("vendors").alias("vendors"))
    cube.select("filters", *FILTERS, "invoice_count", "spend_pln", "unconverted_count", "vendors").write.parquet(location)
    return t.spark.read.parquet(location)


def vendor_count(sketch) -> F.Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def combined(rows: DataFrame) -> DataFrame:
    """Figures of several rows of the cube together, such as two years, without reading invoices.

    The rows must use the same filters, so that no invoice is in two of them.
    """
    return rows.agg(F.sum("invoice_count").alias("invoice_count"), dec(F.sum("spend_pln")).alias("spend_pln"),
                    F.sum("unconverted_count").alias("unconverted_count"), vendor_count(F.hll_union_agg("vendors")).alias("vendor_count"))


def spend_cube(t: Tables, location: str) -> DataFrame:
    """Write the cube to ``location``; return it with supplier counts in place of the sketches."""
    return write_spend_cube(t, location).withColumn("vendor_count", vendor_count("vendors")).drop("vendors")
