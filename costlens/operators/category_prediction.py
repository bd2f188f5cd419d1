"""Categories for unclassified invoices, learned from the classified ones.

An invoice gives two clues to its category: its vendor and its description. For each clue the examples
are counted by category once, over all invoices. How far a kind of clue can be trusted is
learned from the same counts: each example is predicted from the others that share the clue, and
the strength of the common shares is chosen so that these predictions are likeliest. A clue
that says nothing then changes nothing, and one that decides the category outweighs the rest. A description
never seen before is judged by its words.

Whether vendor, description, both or neither are used is decided on withheld examples, and
the accuracy of each choice is reported beside that of always naming the most common category.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.joins import join_per_key
from costlens.plans.workspace import new_run_dir
from costlens.sources.tables import Tables

VENDOR, DESCRIPTION, WORD = "vendor", "description", "word"
#: Kinds of clues that a prediction may use, the first preferred where accuracy is equal.
CHOICES = {"vendor and description": (VENDOR, DESCRIPTION), "description": (DESCRIPTION,), "vendor": (VENDOR,),
           "most common category": ()}
#: Weights tried for the common shares, as a number of examples.
STRENGTHS = [10.0 ** k for k in range(-3, 7)]
VOTES = "map<string, struct<prior: double, weight: double>>"
#: One example in so many is withheld to measure accuracy.
WITHHELD = 5


class CategoryModel(NamedTuple):
    votes: DataFrame  # kind, clue, votes: the log share and the clue's weight of each category seen with it
    sizes: dict[str, int]
    common: str | None
    common_share: float


def category_label() -> Column:
    """The category without surrounding white space; NULL if nothing is left."""
    trimmed = F.regexp_replace("category", r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def fit_categories(examples: DataFrame) -> CategoryModel:
    """Learn from ``examples`` (vendor_id, description, label); counts are stored, not collected."""
    spark, folder = examples.sparkSession, new_run_dir(examples.sparkSession, "category-clues")
    n = F.sum("n").alias("n")
    examples.groupBy("vendor_id", "description", "label").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/examples")
    counts = spark.read.parquet(f"{folder}/examples")
    described = counts.filter("description is not null").groupBy("description", "label").agg(n)
    clues = (
        counts.filter("vendor_id is not null").groupBy(F.lit(VENDOR).alias("kind"), F.col("vendor_id").cast("string").alias("clue"), "label").agg(n)
        .union(described.select(F.lit(DESCRIPTION), "description", "label", "n"))
        .union(described.select(F.explode(_words(F.col("description"))).alias("clue"), "label", "n")
               .groupBy(F.lit(WORD), "clue", "label").agg(n))
    )
    examples_in_all = counts.agg(n).first()["n"]
    shares = counts.groupBy("label").agg(n).withColumn("share", F.col("n") / F.lit(examples_in_all))
    common = shares.orderBy(F.desc("n"), "label").first()
    seen = F.collect_list(F.struct("label", "share", "n"))
    clues.join(shares.drop("n"), "label").groupBy("kind", "clue").agg(seen.alias("seen"), n).write.parquet(f"{folder}/clues")
    clues = spark.read.parquet(f"{folder}/clues")
    fit = [F.sum(F.expr(f"aggregate(seen, 0D, (a, x) -> a + x.n * ln((x.n - 1 + {s}D * x.share) / (n - 1 + {s}D)))")) for s in STRENGTHS]
    likely = clues.groupBy("kind").agg(F.count(F.lit(1)).alias("clues"), F.array(*fit).alias("fit")).collect()
    strength = F.lit(None).cast("double")
    for row in likely:
        best = STRENGTHS[max(range(len(STRENGTHS)), key=lambda k: (row["fit"][k], k))]
        strength = F.when(F.col("kind") == row["kind"], F.lit(best)).otherwise(strength)
    votes = clues.withColumn("s", strength).select("kind", "clue", F.expr(
        "map_from_entries(transform(seen, x -> struct(x.label, struct(ln(x.share) as prior, ln(1 + x.n / (s * x.share)) as weight))))").cast(VOTES).alias("votes"))
    return CategoryModel(votes, {r["kind"]: r["clues"] for r in likely},
                         common and common["label"], common["share"] if common else 1.0)


def _description_votes(model: CategoryModel, invoices: DataFrame) -> DataFrame:
    """Votes for each description in ``invoices``: its own, or those of its words if it is new."""
    known = model.votes.filter(F.col("kind") == DESCRIPTION).select(F.col("clue").alias("description"), "votes")
    asked = invoices.select("description").filter("description is not null").distinct()
    words = model.votes.filter(F.col("kind") == WORD).select(F.col("clue").alias("_word"), "votes")
    new = asked.join(known, "description", "left_anti").select("description", F.explode(_words(F.col("description"))).alias("_word"))
    judged = (
        new.join(words, "_word").select("description", F.explode("votes").alias("label", "v"))
        .groupBy("description", "label").agg(F.struct(F.first("v.prior").alias("prior"), F.sum("v.weight").alias("weight")).alias("v"))
        .groupBy("description").agg(F.map_from_entries(F.collect_list(F.struct("label", "v"))).cast(VOTES).alias("votes"))
    )
    return known.join(asked, "description", "left_semi").unionByName(judged)


def _category(model: CategoryModel, votes: list[str]) -> Column:
    """The category with the highest summed weight; one that no clue names keeps its share alone."""
    if model.common is None:
        return F.lit(None).cast("string")
    named = F.array_distinct(F.concat(F.array(F.lit(model.common)), *[F.coalesce(F.map_keys(c), F.array().cast("array<string>")) for c in votes]))
    share = F.log(F.lit(model.common_share))

    def score(label: Column) -> Column:
        own = [F.try_element_at(F.col(c), label) for c in votes]
        total = F.coalesce(*[v["prior"] for v in own], share)
        for v in own:
            total += F.coalesce(v["weight"], F.lit(0.0))
        return F.struct(total.alias("score"), label.alias("label"))

    return F.array_max(F.transform(named, score))["label"]


def with_categories(model: CategoryModel, invoices: DataFrame, choices: dict[str, str]) -> DataFrame:
    """Add one predicted category per entry of ``choices`` (column name -> entry of ``CHOICES``)."""
    vendors = model.votes.filter(F.col("kind") == VENDOR).select(F.col("clue").alias("_vendor"), F.col("votes").alias(f"_{VENDOR}_votes"))
    stored = f"{new_run_dir(invoices.sparkSession, 'category-votes')}/descriptions"
    _description_votes(model, invoices).write.parquet(stored)
    texts = invoices.sparkSession.read.parquet(stored).toDF("_text", f"_{DESCRIPTION}_votes")
    rows = invoices.withColumns({"_vendor": F.col("vendor_id").cast("string"), "_text": F.col("description")})
    rows = join_per_key(rows, vendors, "_vendor", ["invoice_id"], model.sizes.get(VENDOR, 0), how="left")
    rows = join_per_key(rows, texts, "_text", ["invoice_id"], texts.count(), how="left")
    named = {c: _category(model, [f"_{kind}_votes" for kind in CHOICES[choice]]) for c, choice in choices.items()}
    return rows.withColumns(named).drop("_vendor", "_text", f"_{VENDOR}_votes", f"_{DESCRIPTION}_votes")


def category_accuracy(examples: DataFrame) -> DataFrame:
    """``choice``, ``examples`` and ``accuracy`` on a withheld fifth of ``examples``, for each of ``CHOICES``."""
    withheld = F.pmod(F.xxhash64("invoice_id"), F.lit(WITHHELD)) == 0
    model = fit_categories(examples.filter(~withheld))
    columns = {f"c{k}": choice for k, choice in enumerate(CHOICES)}
    judged = with_categories(model, examples.filter(withheld), columns)
    right = [F.struct(F.lit(choice).alias("choice"), F.count(F.lit(1)).alias("examples"),
                      F.avg(F.col(c).eqNullSafe(F.col("label")).cast("int")).alias("accuracy")) for c, choice in columns.items()]
    return judged.agg(F.array(*right).alias("lines")).select(F.inline("lines"))


def predict_invoice_category(t: Tables, target: str) -> DataFrame:
    """A category for every invoice that has none; what was measured goes to ``target``.

    ``target/category_accuracy`` tells how often each choice of clues was right on withheld examples. The
    best of them makes the predictions, learned from all examples. Repeated invoices are removed once, into a narrow table that
    all steps read.
    """
    stored = f"{new_run_dir(t.spark, 'category-invoices')}/invoices"
    t.invoices_once("vendor_id", "description", "category").withColumn("label", category_label()).drop("category").write.parquet(stored)
    inv = t.spark.read.parquet(stored)
    examples = inv.filter("label is not null")
    category_accuracy(examples).write.parquet(f"{target}/category_accuracy")
    measured = {r["choice"]: r["accuracy"] or 0.0 for r in t.spark.read.parquet(f"{target}/category_accuracy").collect()}
    best = max(CHOICES, key=lambda choice: measured[choice])
    found = with_categories(fit_categories(examples), inv.filter("label is null"), {"predicted_category": best})
    return found.select("invoice_id", "predicted_category")
