"""Supplier accounts whose names differ only by typing errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.components import connected_components
from costlens.operators.procurement import normalized_name
from costlens.sources.tables import Tables

#: Shorter names differ by one character too often without meaning the same.
LEAST_LENGTH = 8

# Keys of a name x by which similar names find each other, k running over its characters: with one of them
# blanked out (a replaced character), left out (one too many or too few), or swapped with the next one.
_BLANKED = "transform(sequence(1, length(x)), k -> concat('r', k, ':', left(x, k - 1), substr(x, k + 1)))"
_SHORTER = "transform(sequence(1, length(x)), k -> concat('n:', left(x, k - 1), substr(x, k + 1)))"
_SWAPPED = "transform(sequence(1, length(x) - 1), k -> concat('n:', left(x, k - 1), substr(x, k + 1, 1), substr(x, k, 1), substr(x, k + 2)))"


def similar_names(names: DataFrame) -> DataFrame:
    """Links (a, b) that join the ids of ``names`` (id, x) which one typing error turns into each other.

    Names are never compared pair by pair. Names with the same key form a star around the smallest id; a
    left-out or swapped character counts only where a name equals the result. Two names similar to a third
    may so be linked with each other instead of with it, which leaves the groups as they are.
    """
    keys = names.select("id", F.explode(F.expr(f"array_distinct(concat({_BLANKED}, {_SHORTER}, {_SWAPPED}))")).alias("key"), F.lit(False).alias("itself"))
    keys = keys.union(names.select("id", F.concat(F.lit("n:"), "x"), F.lit(True)))
    groups = keys.groupBy("key").agg(
        F.min("id").alias("b"), F.count(F.lit(1)).alias("n"), F.bool_or("itself").alias("real"))
    groups = groups.filter((F.col("n") > 1) & (F.col("real") | F.col("key").startswith("r")))
    return keys.join(groups, "key").filter("id <> b").select(F.col("id").alias("a"), "b").distinct()


def misspelt_suppliers(t: Tables) -> DataFrame:
    """Accounts in groups of names linked by single typing errors, for review before they are merged.

    A typing error inserts, deletes or replaces one character, or swaps two neighbours. Groups hold at least
    two different names; letter case and spacing don't matter.
    """
    accounts = t.vendor_accounts.select("vendor_id", "vendor_name", normalized_name().alias("x")).filter(F.length("x") >= LEAST_LENGTH)
    names = accounts.groupBy("x").agg(F.min("vendor_id").alias("id"))
    groups = connected_components(similar_names(names)).toDF("id", "group_id")
    found = accounts.join(names.join(groups, "id"), "x")
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_accounts"))
    return found.join(sizes, "group_id").select("vendor_id", "vendor_name", "group_id", "group_accounts")
