"""Products that the same people hold, found as frequent item sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import Tables

RULES = "other_products string, product string, holders long, support double, confidence double"


def products_per_person(t: Tables) -> DataFrame:
    """``employee_id`` and the distinct names of the products that they hold a seat of now."""
    licenses = t.small(t.software_licenses.filter("is_active = 1 and product_name is not null")
                       .select("license_id", "product_name"), "software_licenses")
    held = t.license_assignments.filter("released_date is null and employee_id is not null").select("employee_id", "license_id")
    return held.join(licenses, "license_id").groupBy("employee_id").agg(F.collect_set("product_name").alias("products"))


def products_held_together(t: Tables, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Per set of products held together: each product, and how often holders of the others hold it too.

    Sets count if at least ``min_support`` of the people with any product hold all of it, and
    products in them if at least ``min_confidence`` of those who hold the others have them.
    """
    people = products_per_person(t).cache()
    try:
        count = people.count()
        if not count:
            return t.spark.createDataFrame([], RULES)
        # The limits are lowered a little for the search, which rounds them otherwise than the exact test below.
        model = FPGrowth(itemsCol="products", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence * (1 - 1e-9)).fit(people)
        rules = model.associationRules
    finally:
        people.unpersist()
    holders = F.round(F.col("support") * count).cast("long")
    found = rules.select(F.array_join(F.array_sort("antecedent"), " | ").alias("other_products"),
                         F.col("consequent")[0].alias("product"), holders.alias("holders"),
                         (holders / F.lit(count)).alias("support"), "confidence")
    return found.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
